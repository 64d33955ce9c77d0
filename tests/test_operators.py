"""Test the skew-safe operators against brute-force implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.conftest import settings
from tripfold.operators.duplicates import aggregate_duplicates
from tripfold.operators.intervals import aggregate_in_intervals
from tripfold.operators.key_order import ROW_ID_COLUMN, KeyOrder, with_row_id
from tripfold.operators.medians import compute_median_bounds
from tripfold.operators.regions import label_connected_regions
from tripfold.operators.running import (
    max_before,
    next_row,
    previous_row,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from tripfold.settings import MIN_HOT_KEY_ROWS


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame where a third of the rows share one key and all share one timestamp."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5_000).cast("string")
    )
    return spark.range(num_rows).withColumns(
        {"key": key, "t": F.timestamp_seconds(F.lit(0))}
    )


def test_hot_key_is_split_evenly_despite_tied_timestamps(spark):
    df = create_skewed_df(spark, 3_000_000)
    order = KeyOrder.plan(df, ["key"], ["t", "id"])
    max_slice_size = (
        order.sliced(df)
        .groupBy(*order.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert df.filter(order.hot).select("key").distinct().collect() == [("hot",)]
    assert max_slice_size < 3_000_000 / 8 / 2


def test_split_count_is_bounded_by_task_count(spark):
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000"
    }
    df = create_skewed_df(spark, 300_000)
    with settings(spark, {MIN_HOT_KEY_ROWS: "1", **partition_conf}):
        order = KeyOrder.plan(df, ["key"], ["id"])
    assert 2_000 < order.cut_count <= 4 * 2_000
    counts_df = with_running_aggregates(df, order, before=sum_before(F.lit(1))).filter(
        "key = 'hot'"
    )
    assert counts_df.filter(F.col("before") * 3 != F.col("id")).isEmpty()


def test_uniformly_distributed_keys_are_not_split(spark):
    df = create_skewed_df(spark, 1_500_000).filter("key != 'hot'")
    assert not KeyOrder.plan(df, ["key"], ["id"]).has_hot_keys


def test_regular_and_hot_keys_are_processed_separately(spark, tiny_slices):
    def count_rows(df, order):
        return df.groupBy(F.lit(order.has_hot_keys).alias("is_cut")).count()

    df = create_skewed_df(spark, 900).replace("1", None, "key")
    counts_df = KeyOrder.plan(df, ["key"], ["id"]).apart(df, count_rows)
    assert dict(counts_df.collect()) == {True: 300, False: 599}


def test_lookup_matches_left_join(spark, either_slicing):
    df = create_skewed_df(spark, 900).replace("1", None, "key")
    lookup_df = spark.createDataFrame(
        [("hot", "x"), ("2", "y"), (None, "z")], ["key", "name"]
    )
    result_df = KeyOrder.plan(df, ["key"], []).look_up(df, lookup_df)
    assert_same_rows(
        collect_rows(result_df), collect_rows(df.join(lookup_df, "key", "left"))
    )


def test_row_ids_allow_splitting_duplicate_rows(spark, tiny_slices):
    duplicates_df = with_row_id(spark.range(9_000).select(F.lit("same").alias("key")))
    order = KeyOrder.plan(duplicates_df, ["key"], [ROW_ID_COLUMN])
    slice_counts_df = order.sliced(duplicates_df).groupBy(*order.partition).count()
    sizes = [row["count"] for row in slice_counts_df.collect()]
    assert sum(sizes) == 9_000 and max(sizes) < 9_000 / 48


def test_running_aggregates(spark, either_slicing):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabbc"), n, rng.choice([None, rng.randrange(n + 1)]))
        for n in range(500)
    ]
    df = spark.createDataFrame(
        [*rows, ("lone", 0, None)], "key string, n long, value long"
    )
    result_df = with_running_aggregates(
        df,
        KeyOrder.plan(df, ["key"], ["n"]),
        total=sum_before(F.col("value")),
        rest=sum_after(F.col("n")),
        peak=max_before(F.col("value")),
        previous=previous_row("value"),
        next=next_row("value"),
    )
    by_key = defaultdict(list)
    for row in sorted(collect_rows(result_df), key=lambda row: row["n"]):
        by_key[row["key"]].append(row)
    assert sum(map(len, by_key.values())) == 501
    for group in by_key.values():
        neighbours = [None, *({"value": row["value"]} for row in group), None]
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            assert (row["total"], row["peak"]) == (
                sum(preceding),
                max(preceding, default=None),
            )
            assert row["rest"] == sum(other["n"] for other in group[index + 1 :])
            assert (row["previous"], row["next"]) == (
                neighbours[index],
                neighbours[index + 2],
            )


def test_median_bounds(spark, either_slicing):
    rng = random.Random(2)
    groups = {
        "even": [rng.random() for _ in range(400)],
        "odd": [float(rng.randrange(60)) for _ in range(301)],
        "two halves": [1.0] * 50 + [9.0] * 50,
        "one": [4.0],
        None: [-1.0, 2.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = compute_median_bounds(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    assert {key: (low, high) for key, low, high in result_df.collect()} == {
        key: (statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    }


def test_aggregates_points_in_overlapping_intervals(spark, either_slicing):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    points = [
        (rng.choice(keys), rng.randrange(300), rng.choice([None, n]))
        for n in range(700)
    ]
    intervals = [
        (
            n,
            rng.choice([*keys, "bare"]),
            start,
            start + rng.choice([-1, 0, 1, 5, 40, 400]),
        )
        for n, start in enumerate(rng.choices(range(-20, 320), k=400))
    ]
    expected = []
    for interval_id, key, start, end in intervals:
        matches = [
            v for k, time, v in points if key and k == key and start <= time <= end
        ]
        non_null = [value for value in matches if value is not None]
        extrema = {
            "least": min(non_null, default=None),
            "greatest": max(non_null, default=None),
        }
        expected += (
            [{"id": interval_id, "matches": len(matches), **extrema}] if matches else []
        )
    result_df = aggregate_in_intervals(
        spark.createDataFrame(intervals, "id long, key string, start long, end long"),
        spark.createDataFrame(points, "key string, time long, value long"),
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("tile_bits", [(8, 11, 14), (2, 4)])
def test_connected_regions_merge_across_tile_boundaries(spark, tile_bits):
    rng = random.Random(4)
    cells = {
        (row, col)
        for row in range(-20, 20)
        for col in range(-20, 20)
        if rng.random() < 0.36
    }
    cells |= {(100 + n, 900 - n) for n in range(1_500)}
    cells |= {
        (-23_040, -46_080),
        (-23_040, 46_080),
        (-23_039, -46_080),
        (23_040, 46_080),
    }
    expected = {}
    for seed in sorted(cells):
        frontier = [seed]
        while frontier:
            row, col = cell = frontier.pop()
            if cell in cells and cell not in expected:
                expected[cell] = seed
                frontier += [(row + i, col + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    cells_df = spark.createDataFrame(list(cells), "cell_row int, cell_col int")
    result_df = label_connected_regions(cells_df, tile_bits)
    assert sorted((row[:2], row[2:]) for row in result_df.collect()) == sorted(
        expected.items()
    )


def test_deduplication_preserves_values_and_groups_nulls_and_nans(spark):
    df = spark.createDataFrame(
        [(-0.0,), (None,), (None,), (math.nan,), (math.nan,)], "x double"
    )
    rows = aggregate_duplicates(df, ["x"], F.count("*").alias("copies")).collect()
    value_counts = sorted((str(row.x), row.copies) for row in rows)
    assert value_counts == [("-0.0", 1), ("None", 2), ("nan", 2)]
