"""Fault injection for verifying that an interrupted refresh resumes cleanly on a given file system."""

from contextlib import suppress
from typing import Any, NoReturn

from tillhouse.plans.builds import refresh_marts
from tillhouse.storage.versions import VersionedFolder
from tillhouse.storage.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass error handling and retries."""


class _CrashingFolder(VersionedFolder):
    def publish(self, write: str, marker: dict[str, Any]) -> NoReturn:
        raise _SimulatedCrash


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, stop_at: str):
        super().__init__(warehouse.spark, warehouse.root, warehouse.base)
        self._stop_at = stop_at

    def versions(self, table: str) -> VersionedFolder:
        if table == self._stop_at:
            return _CrashingFolder(self.spark, f"{self.root}/{table}")
        return super().versions(table)


def refresh_until_crash(warehouse: Warehouse, refresh_id: str, stop_at: str) -> None:
    """Refresh the marts sequentially and simulate a crash after ``stop_at`` is written but before it is committed."""
    with suppress(_SimulatedCrash):
        refresh_marts(_CrashingWarehouse(warehouse, stop_at), refresh_id, at_once=1)
