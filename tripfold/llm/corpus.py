"""Shared input preparation for document operators."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.storage.scratch import broadcast_if_small

# Plan nodes whose row order may be non-deterministic: shuffles and opaque RDD sources.
_UNORDERED_PLAN_NODE_PATTERN = re.compile(r"\bExchange\b|\bExistingRDD\b")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls as empty and invalid sequences as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` cleaned by :func:`sanitize_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the
    row with the longest text is kept, with ties broken by row values. If the ids are already
    unique, the check scans only the id column.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .select(F.struct("*").alias("row"), F.length(sanitize_text()).alias("length"))
        .groupBy("row.doc_id")
        .agg(F.max_by("row", F.struct("length", F.to_json("row"))).alias("row"))
        .select("row.*")
    )
    return _anti_join_ids(docs, duplicate_ids).unionByName(deduplicated)


def ensure_deterministic_order(docs: DataFrame) -> DataFrame:
    """Keep row order stable when a partition is recomputed. Requires unique document ids.

    Row order determines which records a task packs together. If it changed after an executor loss,
    downstream tasks would see a mix of old and new blocks, losing or duplicating rows. File scans
    are deterministic, so the sort is applied only if the plan has a shuffle or an RDD source.
    """
    plan = docs._jdf.queryExecution().simpleString()
    return (
        docs.sortWithinPartitions("doc_id")
        if _UNORDERED_PLAN_NODE_PATTERN.search(plan)
        else docs
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the documents whose id is in ``excluded``.

    Texts are shuffled only if there are too many excluded ids to broadcast.
    """
    return _anti_join_ids(docs, broadcast_if_small(excluded.select("doc_id")))


def _anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    join_condition = F.col("docs.doc_id") == F.col("ids.doc_id")
    return docs.alias("docs").join(ids.alias("ids"), join_condition, "left_anti")
