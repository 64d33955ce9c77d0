"""Named queries that run each operator on a full table with its production parameters.

A dataset is a directory containing the tables ``documents``, ``pages``, ``labels`` and
``benchmark``, each stored as ``<name>.parquet``. When an operator returns full texts or token ids,
the query reports counts and checksums instead, so that two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.byte_bpe import ByteBpe, encode_documents
from tripfold.llm.decontamination import find_benchmark_matches
from tripfold.llm.exact_dedup import find_exact_duplicates
from tripfold.llm.html_extraction import extract_main_text
from tripfold.llm.jaccard_join import find_jaccard_components
from tripfold.llm.license_scan import scan_licenses
from tripfold.llm.quality import QualityModel, train_quality_model
from tripfold.llm.secret_scan import BASE_KINDS, find_secrets
from tripfold.llm.suffix_dedup import remove_repeated_passages
from tripfold.llm.token_ids import get_vocabulary_path
from tripfold.llm.token_records import (
    TextEncoder,
    read_token_records,
    write_token_records,
)
from tripfold.storage.scratch import new_scratch_dir

MIN_QUALITY = 0.3

# DuckDB reference query for exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.9 Jaccard similarity over three-word shingles."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal stats after deduplicating passages of at least 100 bytes."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, allowing an edit rate of up to 10%."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, items, error_rate=0.1)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, using ``doc_id`` as the repository and ``source`` as owner."""

    def filter_secrets(field: str, value: object) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(count_secrets("kind", rule.name) for rule in BASE_KINDS),
        F.sha2(format_spans(filter_secrets("base", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scores = train_dataset_quality_model(docs, data_dir).score(docs)
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to record files, read them back and report checksums."""
    output_dir = new_scratch_dir(spark, "token-records")
    encoder = TextEncoder(get_vocabulary_path("word_bpe_49k.json"), by_word=True)
    write_token_records(
        read_table(spark, data_dir, "documents"), output_dir, encoder, end_id=1
    )
    records = read_token_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, decode it again and report checksums of both."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, load_standard_bpe(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with their locations and any wording changes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the dataset's Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_dataset_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the dataset's labels, holding out 20% for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def load_standard_bpe() -> ByteBpe:
    """Load the 50,000-token byte-level BPE vocabulary from ``TOKENIZER_DIR``."""
    return ByteBpe.from_file(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
