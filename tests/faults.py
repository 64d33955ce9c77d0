"""Helpers for injecting faults into a job and inspecting a table's data files."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from tripfold.storage.day_table import DayPartitionedTable
from tripfold.storage.paths import HadoopPath


@contextmanager
def dying_at_move(target_part: str, skip: int = 0) -> Iterator[None]:
    """Fail all but the first ``skip`` moves to matching paths, and assert that the block raises."""
    original_move = HadoopPath.move_to
    move_counter = count()

    def move_or_fail(source: HadoopPath, target: HadoopPath) -> None:
        if target_part in str(target) and next(move_counter) >= skip:
            raise OSError("made-up power cut")
        original_move(source, target)

    with patch.object(HadoopPath, "move_to", move_or_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield


@contextmanager
def before_next_write(
    table: DayPartitionedTable, other_job: Callable[[], object]
) -> Iterator[None]:
    """Simulate a concurrent job by running ``other_job`` between the block's read and write."""
    original_new_draft = table.root.new_draft
    pending_jobs = [other_job]

    def patched_new_draft():
        while pending_jobs:
            pending_jobs.pop()()
        return original_new_draft()

    with patch.object(table.root, "new_draft", patched_new_draft):
        yield
    assert not pending_jobs


def get_data_file_mtimes(table: Path, day: str = "*") -> dict[Path, int]:
    """Map each of the table's data files to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in table.glob(f"[!_]*={day}/*.parquet")
    }
