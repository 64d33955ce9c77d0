"""A resumable commit protocol for adding and removing a table's data files.

Spark's plain append duplicates rows when a micro-batch is retried, and its overwrite can lose a
partition if the job fails mid-commit. Instead, each change is written to a staging directory, and a
manifest in ``_pending`` records the files to add and remove before any are moved. The next reader
or writer completes any pending commit. Completed manifests are kept in ``_applied``, and replaced
files in ``_retired``. Readers ignore all three directories.
"""

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from tripfold.storage.paths import HadoopPath

RETIRED = "_retired"

_MOVES_PER_THREAD = 64
_MAX_THREADS = 32


@dataclass(frozen=True)
class FileCommit:
    """Manifest of relative paths to ``add`` from the staging directory ``draft`` and to ``retire``.

    ``details`` holds arbitrary job metadata stored with the commit.
    """

    draft: str
    add: list[str]
    retire: list[str]
    details: dict = field(default_factory=dict)


class CommitLog:
    """Commit log for the table at ``root``.

    ``on_moved`` is called after a commit's files are moved and before it is marked as applied.
    """

    def __init__(self, root: HadoopPath, on_moved: Callable[[FileCommit], None]):
        self._root, self._on_moved = root, on_moved
        self._pending = root / "_pending"
        self._applied = root / "_applied"

    def commit(self, change_id: str, commit: FileCommit) -> None:
        self._pending.put_text(change_id, json.dumps(asdict(commit)))
        self._finish(change_id, commit)

    def finish_pending(self) -> None:
        for change_id in self._pending.names():
            self._finish(change_id, _read_commit(self._pending / change_id))

    def applied(self, change_id: str) -> FileCommit | None:
        """Return the commit with this ID, or ``None`` if it has not been applied."""
        manifest_path = self._applied / change_id
        return _read_commit(manifest_path) if manifest_path.exists() else None

    def _finish(self, change_id: str, commit: FileCommit) -> None:
        _move_remaining_files(
            commit.retire, self._root, self._root / RETIRED / change_id
        )
        _move_remaining_files(commit.add, self._root / commit.draft, self._root)
        self._on_moved(commit)
        _move_remaining_files([change_id], self._pending, self._applied)


def _read_commit(manifest_path: HadoopPath) -> FileCommit:
    return FileCommit(**json.loads(manifest_path.read_text()))


def _move_remaining_files(
    files: Sequence[str], source: HadoopPath, target: HadoopPath
) -> None:
    """Move the files, skipping any already moved by a previous attempt."""

    def move(file: str) -> None:
        try:
            (source / file).move_to(target / file)
        except OSError:
            if (source / file).exists() or not (target / file).exists():
                raise

    if len(files) <= _MOVES_PER_THREAD:
        for file in files:
            move(file)
        return
    with ThreadPoolExecutor(
        min(len(files) // _MOVES_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        list(pool.map(move, files))
