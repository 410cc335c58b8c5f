"""Test helper for asserting that a job neither reads nor rewrites unrelated warehouse partitions."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

from tillhouse.storage.warehouse import Warehouse


@contextmanager
def only_readable(warehouse: Warehouse, ranges: Collection[int]) -> Iterator[None]:
    """Temporarily zero out files in all other key ranges so reads fail, then assert that they are still in use."""

    def list_out_of_range_files() -> set[Path]:
        active_uris = (
            uri for table in warehouse.names() for uri in warehouse[table].inputFiles()
        )
        partition_files = (
            Path(uri.removeprefix("file:")) for uri in active_uris if "/_range_" in uri
        )
        return {
            file
            for file in partition_files
            if int(file.parent.name.split("=")[1]) not in ranges
        }

    original_contents = {file: file.read_bytes() for file in list_out_of_range_files()}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert list_out_of_range_files() == original_contents.keys()
