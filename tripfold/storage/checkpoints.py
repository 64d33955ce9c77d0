"""Checkpoints and state snapshots that let a job resume after a restart."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripfold.storage.paths import StagingPath, HadoopPath

STATE_DIR = "state"

_SNAPSHOT_PREFIX = "step_"
_NOTE = "_NOTE"


class SnapshotStore:
    """Stores one immutable snapshot per step. A retried step reuses its existing snapshot.

    Only the latest two are needed. Older snapshots written by this instance are deleted, so the
    snapshot count stays constant for a long-running job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._written: list[StagingPath] = []
        self._schema: StructType | None = None

    def latest(self) -> int | None:
        """Return the latest saved step, or ``None`` if there are no snapshots."""
        return max(self._steps(), default=None)

    def superseded(self) -> list[HadoopPath]:
        """Return the paths of obsolete snapshots: all but the latest two."""
        return [self.folder(step) for step in self._steps()[:-2]]

    def check_order(self, step: int) -> None:
        """Raise if ``step`` precedes the latest saved step, the only one that can be retried."""
        latest_step = self.latest()
        if latest_step is not None and step < latest_step:
            raise ValueError(
                f"step {step} does not come after step {latest_step} in {self._root}"
            )

    def is_done(self, step: int) -> bool:
        """Return whether the step already has a snapshot, meaning this is a retry."""
        self.check_order(step)
        return self.folder(step).exists()

    def folder(self, step: int) -> HadoopPath:
        return self._root / f"{_SNAPSHOT_PREFIX}{step}"

    def read(self, step: int) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(str(self.folder(step)))

    def note(self, step: int) -> dict:
        """Return the metadata saved with a step's snapshot."""
        metadata_path = self.folder(step) / _NOTE
        return json.loads(metadata_path.read_text()) if metadata_path.exists() else {}

    def save(self, step: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Atomically save a snapshot for the step, unless one already exists."""
        if self.is_done(step):
            return
        staging_dir = self._root.new_draft()
        df.write.parquet(str(staging_dir))
        if metadata:
            staging_dir.put_text(_NOTE, json.dumps(metadata))
        self._written.append(staging_dir.publish_as(self.folder(step)))
        self._schema = df.schema
        while len(self._written) > 2:
            self._written.pop(0).discard()

    def _steps(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in self._root.names()
        )


class Checkpoint:
    """A job's checkpoint directory, holding its source offsets and state snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        root = HadoopPath(spark, path)
        if not (root / "job_id").exists():
            root.put_text("job_id", uuid.uuid4().hex)
        self.spark = spark
        self.position = str(root / "position")
        self.state = SnapshotStore(spark, str(root / STATE_DIR))
        self._job_id = (root / "job_id").read_text()

    def change_id(self, step: int | str) -> str:
        """Return the idempotency key for a step's writes: stable across retries, unique per job."""
        return f"{self._job_id}-{step}"
