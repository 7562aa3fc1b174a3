"""Fault injection helpers that crash a job just before or after a table commit."""

from pathlib import Path
from unittest.mock import patch

from shelfmargin.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate an abrupt job failure."""


def stopping_before(table: str):
    """Crash the job after the table's data files are written but before the commit."""
    return _patch_commit_to_crash(table, completes=False)


def stopping_after(table: str):
    """Crash the job immediately after a write to the table is committed."""
    return _patch_commit_to_crash(table, completes=True)


def _patch_commit_to_crash(table: str, completes: bool):
    original_commit = Warehouse._complete

    def commit_or_crash(warehouse: Warehouse, path: str, marker: dict) -> None:
        should_crash = Path(path).parent.name == table
        if completes or not should_crash:
            original_commit(warehouse, path, marker)
        if should_crash:
            raise SimulatedCrash(path)

    return patch.object(Warehouse, "_complete", commit_or_crash)
