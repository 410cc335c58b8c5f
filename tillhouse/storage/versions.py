"""Atomic overwrites: write to a new folder alongside the old ones, then commit it as the next version.

Overwriting in place leaves no readable data if the job fails midway. Instead, each write goes to its own folder
and is committed only when a numbered marker file references it::

    customers/v00000001-3f2a9c1e/part-*.parquet
    customers/v00000002-b71d04aa/part-*.parquet    (uncommitted, so ignored)
    customers/_versions/00000001.json

Writes never delete data, so a job can read from the same table that it overwrites.
"""

import json
import re
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrameWriter

from tillhouse.storage.folders import Folder

_WRITE_ID_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


class VersionedFolder(Folder):
    """The version history of one output. Supports one writer at a time and any number of readers."""

    def newest(self) -> dict[str, Any] | None:
        """Return the latest commit marker, whose ``write`` names its folder, or ``None`` if nothing is committed."""
        latest_version = self._newest_number()
        return (
            json.loads(self.read_text(_marker_name(latest_version)))
            if latest_version
            else None
        )

    def draft(self, writer: DataFrameWriter) -> str:
        """Stage the output of ``writer`` in a new folder, not yet visible to readers, and return the folder name."""
        write_id = f"v{self._newest_number() + 1:08d}-{uuid4().hex[:8]}"
        writer.mode("append").save(self.make(write_id))
        return write_id

    def publish(self, write: str, marker: dict[str, Any]) -> None:
        """Commit a staged write as the latest version. Fails if another write has committed since it started."""
        name = _marker_name(_parse_version_number(write))
        if self.holds(name):
            raise RuntimeError(f"another job has changed {self.path} meanwhile")
        self.write_text(name, json.dumps({**marker, "write": write}))

    def past_writes(self) -> list[str]:
        """Return the folders of all writes, complete or not, that can no longer be committed as a new version."""
        latest = self._newest_number()
        return [
            name
            for name in self.names()
            if _WRITE_ID_PATTERN.fullmatch(name)
            and _parse_version_number(name) <= latest
        ]

    def _newest_number(self) -> int:
        """Find the latest version by binary search. Markers are numbered consecutively, so no listing is needed."""
        upper = 1
        while self.holds(_marker_name(upper)):
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates, True, key=lambda version: not self.holds(_marker_name(version))
        )


def _marker_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _parse_version_number(write: str) -> int:
    return int(_WRITE_ID_PATTERN.fullmatch(write)[1])
