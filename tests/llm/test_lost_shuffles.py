"""Test that results stay correct when shuffle files are lost after some tasks have read them."""

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.conftest import create_isolated_session
from tests.llm import by_hand
from tests.llm.made_up import collect_by_doc_id, documents, generate_prose
from tripfold.llm.corpus import ensure_deterministic_order, select_texts
from tripfold.llm.exact_dedup import find_exact_duplicates
from tripfold.llm.suffix_dedup import remove_repeated_passages

ORIGINALS = [generate_prose(random.Random(seed), 200) for seed in range(150)]
TEXTS = dict(enumerate(ORIGINALS * 4))


@pytest.fixture(scope="module")
def restless_docs(spark) -> DataFrame:
    """Return shuffled documents whose row order changes on every read, as on a cluster."""
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    docs = documents(create_isolated_session(spark, multi_wave_conf), TEXTS.items())
    return docs.sortWithinPartitions(
        F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    )


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle outputs once per stage, after a quarter of its tasks complete."""
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss() -> set[int]:
        affected_stages = set()
        while not stop_event.wait(0.01):
            for stage_id in set(status_tracker.getActiveStageIds()) - affected_stages:
                stage_info = status_tracker.getStageInfo(stage_id)
                if (
                    stage_info
                    and 4 * stage_info.numCompletedTasks >= stage_info.numTasks
                ):
                    map_output_tracker.removeOutputsOnExecutor("driver")
                    affected_stages.add(stage_id)
        return affected_stages

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


def test_exact_duplicates(spark, restless_docs):
    groups = find_exact_duplicates(restless_docs, table_bytes=60_000)
    with losing_shuffle_files(spark):
        actual = collect_by_doc_id(groups)
    assert {
        doc_id: (row["keep_id"], row["group_size"]) for doc_id, row in actual.items()
    } == {doc_id: (doc_id % len(ORIGINALS), 4) for doc_id in TEXTS}


def test_repeated_passages(spark, restless_docs):
    with losing_shuffle_files(spark):
        actual = collect_by_doc_id(remove_repeated_passages(restless_docs))
    expected = by_hand.remove_repeated_substrings(TEXTS, 100)
    assert {doc_id: row["kept"] for doc_id, row in actual.items()} == {
        doc_id: deduplicated for doc_id, (_, deduplicated) in expected.items()
    }


def test_skips_sort_for_documents_read_directly_from_files(spark, tmp_path):
    documents(spark, TEXTS.items()).write.parquet(str(tmp_path / "docs"))
    parquet_docs = select_texts(
        spark.read.parquet(str(tmp_path / "docs")).filter("doc_id > 3")
    )
    assert ensure_deterministic_order(parquet_docs) is parquet_docs
