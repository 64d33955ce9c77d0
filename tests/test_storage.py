from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.conftest import settings
from tests.faults import get_data_file_mtimes, dying_at_move
from tests.made_up import create_df, summary
from tripfold.schemas import INTEGER, SUMMARY_SCHEMA, record
from tripfold.storage.checkpoints import Checkpoint, SnapshotStore
from tripfold.storage.day_table import DayPartitionedTable, open_archive, open_summaries
from tripfold.storage.merged_table import MergeOnReadTable
from tripfold.storage.paths import HadoopPath
from tripfold.storage.retention import list_expired_partitions, list_obsolete_paths
from tripfold.storage.scratch import new_scratch_dir, temporary_workspace

DAY = 86_400


def sessions(spark, **end_times: float):
    return create_df(
        spark,
        [summary(name, name, 0, end_time) for name, end_time in end_times.items()],
        SUMMARY_SCHEMA,
    )


def stored(spark, folder) -> list[tuple[str, int]]:
    """Read the table as plain Parquet and return sorted (session ID, day of month) pairs."""
    rows = spark.read.parquet(str(folder)).collect()
    return sorted((row.session_id, row.session_date.day) for row in rows)


def test_append_creates_table_and_preserves_existing_files(spark, tmp_path):
    table_dir = tmp_path / "new table"
    table = open_summaries(spark, str(table_dir))
    assert table.read().isEmpty()
    table.append(sessions(spark, a=DAY - 0.000001, b=DAY))
    mtimes_before = get_data_file_mtimes(table_dir)
    table.append(sessions(spark, c=DAY + 5))
    assert stored(spark, table_dir) == [("a", 9), ("b", 10), ("c", 10)]
    assert mtimes_before.items() < get_data_file_mtimes(table_dir).items()


def test_write_parallelism_scales_with_partition_size(spark, tmp_path):
    timestamp_col = F.timestamp_seconds(
        F.when(F.col("id") % 1_000 == 0, DAY).otherwise(0)
    )
    df = spark.range(400_000, numPartitions=8).withColumns(
        {"n": F.xxhash64("id"), "t": timestamp_col}
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        DayPartitionedTable(
            spark, str(tmp_path), df.schema, time="t", day="day"
        ).append(df)
    assert len(get_data_file_mtimes(tmp_path, "1970-01-01")) == 8
    assert len(get_data_file_mtimes(tmp_path, "1970-01-02")) == 1


def test_append_is_idempotent_per_change_id(spark, tmp_path):
    for _ in range(2):
        open_summaries(spark, str(tmp_path)).append(sessions(spark, a=1), "load-1")
    assert stored(spark, tmp_path) == [("a", 9)]


@pytest.mark.parametrize("moves_made", range(4))
def test_interrupted_append_can_be_retried(spark, tmp_path, moves_made):
    sessions_df = sessions(spark, a=1, b=DAY)
    with dying_at_move("", skip=moves_made):
        open_summaries(spark, str(tmp_path)).append(sessions_df, "load-1")
    open_summaries(spark, str(tmp_path)).append(sessions_df, "load-1")
    assert stored(spark, tmp_path) == [("a", 9), ("b", 10)]


def test_replace_days_can_clear_a_partition_and_preserves_unaffected_ones(
    spark, tmp_path
):
    table = open_summaries(spark, str(tmp_path))
    table.append(sessions(spark, a=1, b=DAY, c=2 * DAY))
    mtimes_before = get_data_file_mtimes(tmp_path, "2024-03-11")
    table.replace_days(sessions(spark, d=2), [date(2024, 3, 10)])
    assert stored(spark, tmp_path) == [("c", 11), ("d", 9)]
    assert get_data_file_mtimes(tmp_path, "2024-03-11") == mtimes_before


@pytest.mark.parametrize("moves_made", range(6))
def test_interrupted_partition_overwrite_is_atomic_after_recovery(
    spark, tmp_path, moves_made
):
    table = open_summaries(spark, str(tmp_path))
    table.append(sessions(spark, a=1, b=DAY))
    with dying_at_move("", skip=moves_made):
        table.replace_days(table.read().withColumn("session_id", F.upper("session_id")))
    open_summaries(spark, str(tmp_path))
    first_id, second_id = "AB" if moves_made else "ab"
    assert stored(spark, tmp_path) == [(first_id, 9), (second_id, 10)]


def open_latest_per_ride_table(spark, folder) -> MergeOnReadTable:
    def get_latest_per_ride(df):
        latest_row = F.max_by(F.struct(*SUMMARY_SCHEMA.names), "session_end_time")
        return df.groupBy("ride_id").agg(latest_row.alias("row")).select("row.*")

    return MergeOnReadTable(open_summaries(spark, str(folder)), get_latest_per_ride)


def read_journey_lengths(table: MergeOnReadTable) -> dict[str, float]:
    return dict(table.read().select("ride_id", "journey_length_seconds").collect())


def test_upsert_reads_no_existing_data_and_write_size_is_independent_of_table_size(
    spark, tmp_path
):
    def measure_upsert_bytes(num_existing_rows: int) -> int:
        table_dir = tmp_path / str(num_existing_rows)
        table = open_latest_per_ride_table(spark, table_dir)
        table.upsert(
            sessions(spark, **{f"r{n}": n for n in range(num_existing_rows)}), "history"
        )
        original_contents = {
            file: file.read_bytes() for file in get_data_file_mtimes(table_dir)
        }
        for file in original_contents:
            file.write_text("made-up damage: the upsert must not open this file")
        table.upsert(sessions(spark, r1=2 * DAY, r2=0, new=5), "update")
        for file, content in original_contents.items():
            file.write_bytes(content)
        assert read_journey_lengths(table) == {
            f"r{n}": n for n in range(num_existing_rows)
        } | {"r1": 2 * DAY, "new": 5}
        return sum(
            file.stat().st_size
            for file in set(table_dir.rglob("*.parquet")) - set(original_contents)
        )

    assert measure_upsert_bytes(500) == measure_upsert_bytes(5_000)


def test_repeated_upserts_never_rewrite_data_files(spark, tmp_path):
    table = open_latest_per_ride_table(spark, tmp_path)
    files = set()
    for batch_id in range(33):
        table.upsert(sessions(spark, a=batch_id), f"step-{batch_id}")
        previous_files = files
        files = set(get_data_file_mtimes(tmp_path))
        assert previous_files < files
    assert read_journey_lengths(table) == {"a": 32}


def test_compaction_reduces_merge_on_read_file_count(spark, tmp_path):
    table = open_latest_per_ride_table(spark, tmp_path)
    for batch_id in (1, 2, 2, 3, 4, 5):
        table.upsert(
            sessions(spark, a=batch_id, **{f"r{batch_id}": 0}), f"step-{batch_id}"
        )
    expected = {"a": 5} | {f"r{batch_id}": 0 for batch_id in range(1, 6)}
    assert (
        read_journey_lengths(table) == expected
        and len(get_data_file_mtimes(tmp_path)) == 5
    )
    open_latest_per_ride_table(spark, tmp_path).compact()
    assert len(get_data_file_mtimes(tmp_path)) == 1
    assert read_journey_lengths(
        table
    ) == expected and table.parts.read().count() == len(expected)


def test_retention_lists_obsolete_paths_and_expired_partitions_without_deleting(
    spark, tmp_path
):
    table = open_summaries(spark, f"{tmp_path}/table")
    table.append(sessions(spark, a=1, b=DAY))
    change_id = table.replace(table.read(), sessions(spark, c=1, d=DAY))
    for batch_id in range(3):
        Checkpoint(spark, f"{tmp_path}/job").state.save(batch_id, spark.range(1))
    paths_before = set(tmp_path.rglob("*"))
    future_cutoff = date.today() + timedelta(2)
    past_cutoff = date(2024, 3, 10)
    assert list_obsolete_paths(spark, f"{tmp_path}/table", future_cutoff) == [
        f"{tmp_path}/table/_retired/{change_id}"
    ]
    assert list_obsolete_paths(spark, f"{tmp_path}/job", future_cutoff) == [
        f"{tmp_path}/job/state/step_0"
    ]
    assert list_obsolete_paths(spark, f"{tmp_path}/table", past_cutoff) == []
    assert list_expired_partitions(spark, f"{tmp_path}/table", past_cutoff) == [
        f"{tmp_path}/table/{prefix}session_date=2024-03-09"
        for prefix in ("", f"_retired/{change_id}/")
    ]
    assert set(tmp_path.rglob("*")) == paths_before


def test_rejects_schema_mismatch_wrong_partitioning_and_invalid_change_id(
    spark, tmp_path
):
    table = open_summaries(spark, str(tmp_path))
    table.append(sessions(spark, a=1))
    with pytest.raises(ValueError, match="new rows .* passenger_count:bigint"):
        table.append(sessions(spark, b=1).withColumn("passenger_count", F.lit("two")))
    with pytest.raises(ValueError, match="stored files .* copies:bigint"):
        open_summaries(spark, str(tmp_path), record(SUMMARY_SCHEMA, copies=INTEGER))
    with pytest.raises(ValueError, match="not partitioned by event_date"):
        open_archive(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot name a change"):
        table.append(sessions(spark, b=1), "../elsewhere")
    assert stored(spark, tmp_path) == [("a", 9)]


def test_catalog_table_is_created_and_kept_in_sync(spark):
    def query_session_ids() -> list[str]:
        return sorted(
            row.session_id
            for row in spark.sql("SELECT * FROM fleet_sessions").collect()
        )

    open_summaries(spark, "table:fleet_sessions").append(sessions(spark, a=1))
    assert query_session_ids() == ["a"]
    table = open_summaries(spark, "table:default.fleet_sessions")
    table.append(sessions(spark, b=2, c=DAY))
    assert query_session_ids() == ["a", "b", "c"]
    table.replace_days(sessions(spark), [date(2024, 3, 9)])
    assert query_session_ids() == ["c"]


def test_timestamp_after_year_9999_gets_its_own_partition(spark, tmp_path):
    far_future_timestamp = F.timestamp_seconds(F.lit(253_402_300_800))
    sessions_df = sessions(spark, a=1).withColumn(
        "session_end_time", far_future_timestamp
    )
    table = open_summaries(spark, str(tmp_path))
    table.append(sessions_df)
    table.replace_days(sessions_df)
    assert table.read(table.days_of(sessions_df)).count() == table.read().count() == 1


def test_snapshot_store_prunes_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).save(0, spark.range(1))
    reopened_store = SnapshotStore(spark, str(tmp_path))
    for batch_id in (1, 2, 10):
        reopened_store.save(batch_id, spark.range(batch_id))
    assert {path.name for path in tmp_path.iterdir()} == {"step_0", "step_2", "step_10"}
    assert reopened_store.read(reopened_store.latest()).count() == 10
    with pytest.raises(ValueError, match="does not come after step 10"):
        reopened_store.save(3, spark.range(1))


def test_temporary_workspace_deletes_only_its_own_directory(spark):
    scratch_dir = new_scratch_dir(spark, "feed")
    spark.range(1).write.parquet(scratch_dir)
    with temporary_workspace(spark, "feed") as temp_dir:
        spark.range(1).write.parquet(temp_dir)
    assert (
        HadoopPath(spark, scratch_dir).exists()
        and not HadoopPath(spark, temp_dir).exists()
    )


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_dir = new_scratch_dir(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "feed"
    )
    assert scratch_dir.startswith("hdfs:///shared/feed-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(mock_cluster_session({}), "feed")
