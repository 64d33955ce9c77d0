"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "two words",
    "Ünï çödé 車 🚕 \x00 zero width spaces\x85",
    "  it's   we'll\n\n\nI'M 1234 é  è\tß \x1c end  ",
]

# Column names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "bucket count row length score kept keep_id component_id n_shingles size start end value kind"
    " item_id target removed token_ids findings secrets docs ids"
).split()


def generate_prose(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random sentences from a synthetic vocabulary."""
    syllables = "an ber co dé en for gu hi in jo ka lu".split()

    def build_word(word_id: int) -> str:
        return syllables[word_id % 12] + (
            build_word(word_id // 12) if word_id >= 12 else ""
        )

    punctuation = ["", "", "", "", "", "", ",", "."]
    return " ".join(
        build_word(rng.randrange(vocab_size)) + rng.choice(punctuation)
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert up to ``num_edits`` words."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [generate_prose(rng, 1)] * rng.randrange(
            2
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` pairs, plus ``CLASHING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dictionary keyed by ``doc_id``, asserting that the ids are unique."""
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
