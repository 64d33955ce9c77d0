"""Retention helpers that list obsolete table and checkpoint data.

The library only deletes files created in the same run. These functions list the other paths
eligible for deletion, leaving the cleanup to an external tool.
"""

from datetime import date

from pyspark.sql import SparkSession

from tripfold.functions.times import day_start_seconds
from tripfold.storage.changes import RETIRED
from tripfold.storage.checkpoints import STATE_DIR, SnapshotStore
from tripfold.storage.paths import HadoopPath


def list_obsolete_paths(
    spark: SparkSession, folder: str, cutoff_date: date
) -> list[str]:
    """List retired files and superseded snapshots older than ``cutoff_date``. No job reads them."""
    root = HadoopPath(spark, folder)
    retired = [root / RETIRED / change_id for change_id in (root / RETIRED).names()]
    unused = [*retired, *SnapshotStore(spark, str(root / STATE_DIR)).superseded()]
    return [
        str(path)
        for path in unused
        if path.modified() < 1_000 * day_start_seconds(cutoff_date)
    ]


def list_expired_partitions(
    spark: SparkSession, folder: str, cutoff_date: date
) -> list[str]:
    """List a table's partition directories dated before ``cutoff_date``, including retired ones."""
    root = HadoopPath(spark, folder)
    base_dirs = [
        root,
        *(root / RETIRED / change_id for change_id in (root / RETIRED).names()),
    ]
    partitions = (
        base / name for base in base_dirs for name in base.names() if "=" in name
    )
    return [
        str(path)
        for path in partitions
        if _is_before(path.name.partition("=")[2], cutoff_date)
    ]


def _is_before(day: str, limit: date) -> bool:
    """Return whether the ISO date ``day`` precedes ``limit``. Years after 9999 start with ``+``."""
    return not day.startswith("+") and day < limit.isoformat()
