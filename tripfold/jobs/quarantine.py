"""Recover quarantined messages whose only error is an invalid payload timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.operators.decoding import BAD_TIMESTAMP, accepted_events, decode_messages
from tripfold.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA
from tripfold.storage.checkpoints import Checkpoint
from tripfold.storage.day_table import DayPartitionedTable


def get_repairable_events(quarantined: DataFrame) -> DataFrame:
    """Return the events recovered by using ``ts_attribute`` in place of an invalid timestamp."""
    candidates = quarantined.filter(F.col("reject_reason") == BAD_TIMESTAMP).select(
        *MESSAGE_SCHEMA.names
    )
    return accepted_events(decode_messages(candidates, time_text=F.col("ts_attribute")))


def repair_quarantine(
    quarantine: DayPartitionedTable, archive: DayPartitionedTable
) -> DataFrame:
    """Move the repairable messages to the archive, and return the outcome for every message.

    The move updates two tables, so the events are first saved to a write-ahead journal stored with
    the quarantine. Each run replays the last entry first, so a failure between the two writes does
    not create duplicates.
    """
    journal = Checkpoint(quarantine.spark, str(quarantine.root / "_repairs"))
    last_step = journal.state.latest()
    if last_step is not None:
        _move_to_archive(journal, last_step, quarantine, archive)
    step = 0 if last_step is None else last_step + 1
    journal.state.save(step, get_repairable_events(quarantine.read()))
    _move_to_archive(journal, step, quarantine, archive)

    repaired = journal.state.read(step).select(
        "arrival_seq",
        F.lit(BAD_TIMESTAMP).alias("reject_reason"),
        F.lit(True).alias("repaired"),
        "ride_id",
        "event_time",
    )
    unrepaired = quarantine.read().select(
        "arrival_seq", "reject_reason", F.lit(False).alias("repaired")
    )
    return repaired.unionByName(unrepaired, allowMissingColumns=True)


def _move_to_archive(
    journal: Checkpoint,
    step: int,
    quarantine: DayPartitionedTable,
    archive: DayPartitionedTable,
) -> None:
    events = journal.state.read(step)
    archive.append(events, journal.change_id(step))
    join_keys = list(ARRIVAL_ORDER)
    affected_days = quarantine.days_of(
        quarantine.read().join(events, join_keys, "left_semi")
    )
    if affected_days:
        existing_rows = quarantine.read(affected_days)
        quarantine.replace(
            existing_rows, existing_rows.join(events, join_keys, "left_anti")
        )
