"""Basic file operations on any file system that Spark supports (HDFS, object stores, local disk)."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by this process, which are the only ones it may delete.
_CREATED_PATHS: set[str] = set()


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def file_size(self, name: str) -> int | None:
        """Return an entry's size in bytes, or ``None`` if it is a folder."""
        status = self._files.getFileStatus(self._hadoop_path(self.child(name)))
        return status.getLen() if status.isFile() else None

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(folder)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.overwrite_text(temp_name, text)
        self.move(temp_name, name)

    def overwrite_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self.child(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename or move an entry within this folder."""
        target = self._hadoop_path(self.child(new_name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self.child(name)), target):
            raise OSError(
                f"could not move {self.child(name)} to {self.child(new_name)}"
            )

    def make(self, name: str) -> str:
        """Create a subfolder and return its path. Fails if it already exists."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(self._hadoop_path(self.child(name)))
        _CREATED_PATHS.add(self.child(name))
        return self.child(name)

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        temp_path = self.make(name)
        self._files.deleteOnExit(self._hadoop_path(temp_path))
        return temp_path

    def remove_own(self, name: str) -> bool:
        """Delete a subfolder only if this process created it, and return whether it was deleted."""
        return self.child(name) in _CREATED_PATHS and self._files.delete(
            self._hadoop_path(self.child(name)), True
        )
