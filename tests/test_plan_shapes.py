"""Check query plans for cluster costs: shuffles, scanned columns and execution outside the JVM."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from tests.conftest import SMALL_PARTITION_CONF, create_isolated_session
from tests.made_up import event, create_df
from tripfold.operators.sessions import RIDE_RULES, aggregate_sessions
from tripfold.operators.summaries import plan_arrival_order, ride_aggregates
from tripfold.plans import messages, reports, sessions
from tripfold.schemas import DELIVERED_EVENT_SCHEMA
from tripfold.storage import scratch


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        sessions.ride_sessions,
        sessions.ride_sessions_deduplicated,
        sessions.session_assign,
        sessions.session_endpoints,
        sessions.session_tracks,
        sessions.session_track_segments,
        sessions.session_path_distance,
        sessions.meter_audit,
        sessions.user_sessions_until_purchase,
        reports.live_vs_replay_rides,
    ],
)
def test_unskewed_queries_shuffle_once_without_joins_or_python_udfs(
    spark, odd_dataset, query
):
    plan = get_query_plan(query(spark, odd_dataset))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Pandas|Arrow", plan)


def test_summaries_sort_once_push_down_filters_and_prune_columns(spark, odd_dataset):
    summaries_df = sessions.ride_sessions(spark, odd_dataset)
    assert get_query_plan(summaries_df).count("Sort") == 1
    formatted_plan = get_query_plan(summaries_df, "formatted")
    assert "PushedFilters: [IsNotNull(ride_id)]" in formatted_plan
    assert not re.search("point_idx|latitude|longitude|meter_increment", formatted_plan)


def test_only_hot_keys_are_materialised_and_reaggregated(spark, tmp_path):
    session = create_isolated_session(spark, SMALL_PARTITION_CONF)
    materialised = []
    feed = [event(n, f"ride-{n}" if n % 3 else "flood", n) for n in range(600)]
    create_df(session, feed, DELIVERED_EVENT_SCHEMA).write.parquet(f"{tmp_path}/events")
    events_df = session.read.parquet(f"{tmp_path}/events")

    def materialise_spy(df: DataFrame) -> DataFrame:
        materialised.append(
            (
                get_query_plan(df),
                get_query_plan(df, "formatted"),
                scratch.materialise(df),
            )
        )
        return materialised[-1][-1]

    order = plan_arrival_order(events_df)
    aggregates = ride_aggregates(RIDE_RULES)
    full_plan = get_query_plan(
        aggregate_sessions(events_df, order, RIDE_RULES, aggregates, materialise_spy)
    )
    ((hot_key_plan, hot_key_formatted_plan, partials_df),) = materialised
    assert {row.ride_id for row in partials_df.collect()} == {"flood"}
    assert (hot_key_plan.count("FileScan"), hot_key_plan.count("Exchange")) == (1, 1)
    assert "EqualTo(ride_id,flood)" in hot_key_formatted_plan
    unskewed_plan, _, merge_plan = full_plan.partition("FileScan")
    assert (unskewed_plan.count("Exchange"), unskewed_plan.count("Sort ")) == (1, 1)
    assert "FileScan" not in merge_plan


@pytest.mark.parametrize(
    "query", [messages.parse_events, messages.time_attribute_mismatches]
)
def test_payload_is_parsed_once_regardless_of_downstream_filters(
    spark, odd_dataset, query
):
    plan = get_query_plan(query(spark, odd_dataset), "formatted")
    assert (plan.count("split("), plan.count("from_json("), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "query",
    [messages.parse_events, messages.time_attribute_mismatches, sessions.ride_sessions],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dataset, query):
    no_aqe_session = create_isolated_session(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(query(no_aqe_session, odd_dataset), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize("rows, is_broadcast", [(1_000_000, True), (1_000_001, False)])
def test_broadcast_join_is_used_only_within_row_limit(spark, rows, is_broadcast):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = session.range(10).join(
        scratch.broadcast_if_small(session.range(rows)), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
