"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output, and the dataset directory containing
``labels`` and ``benchmark``. The four filter stages preserve the input columns, regardless of their
names. They drop rows with a null ``doc_id`` and keep at most one row per id. Null text is treated
as empty, text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripfold.llm.byte_bpe import encode_documents
from tripfold.llm.decontamination import drop_contaminated
from tripfold.llm.exact_dedup import drop_exact_duplicates
from tripfold.llm.jaccard_join import drop_near_duplicates
from tripfold.llm.queries import (
    MIN_QUALITY,
    train_dataset_quality_model,
    read_table,
    load_standard_bpe,
)
from tripfold.runtime import start_spark
from tripfold.storage.paths import StagingPath, HadoopPath
from tripfold.storage.scratch import new_scratch_dir

_DATASET_NOTE = "_dataset"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels. Without labels, all documents pass."""
    return train_dataset_quality_model(docs, sf_dir).keep(docs, MIN_QUALITY)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates.

    Documents are linked at Jaccard similarity >= 0.8 over five-word shingles. Blank texts are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, within an edit distance of 10% of its length."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), error_rate=0.1
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trips``.

    ``round_trips`` indicates whether decoding the tokens reproduces the text.
    """
    return encode_documents(docs, load_standard_bpe(), decode=True).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so executor loss
    never recomputes an earlier stage. Each checkpoint is deleted once the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        checkpoint_path = StagingPath(spark, new_scratch_dir(spark, name))
        result_df.write.parquet(str(checkpoint_path))
        if previous_path:
            previous_path.discard()
        docs = spark.read.schema(result_df.schema).parquet(str(checkpoint_path))
        previous_path = checkpoint_path
    return docs


def run_resumably(
    spark: SparkSession, sf_dir: str, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Run the same stages as :func:`run`, yielding each stage's name and output.

    Each output is committed to ``folder``, under the stage's number and name, only once it is
    complete, so an interrupted job resumes after its last completed stage. The dataset must not
    change between runs. Raises ``ValueError`` if ``folder`` contains output from another dataset
    or has a gap in the stage sequence.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = HadoopPath(spark, folder)
    stage_names = [f"{number}-{name}" for number, (name, _) in enumerate(STAGES, 1)]
    completed = root.names()
    if completed != stage_names[: len(completed)]:
        raise ValueError(
            f"{folder} holds {', '.join(completed)}, which are not the first stages"
        )
    _claim_output_dir(root, HadoopPath(spark, sf_dir).uri)
    for name, (_, stage) in zip(stage_names, STAGES):
        if name not in completed:
            staging_path = root.new_draft()
            try:
                stage(spark, docs, sf_dir).write.parquet(str(staging_path))
                staging_path.move_to(root / name)
            finally:
                staging_path.discard()
        docs = spark.read.parquet(str(root / name))
        yield name, docs


def _claim_output_dir(root: HadoopPath, dataset_uri: str) -> None:
    if not (root / _DATASET_NOTE).exists():
        root.put_text(_DATASET_NOTE, dataset_uri)
    if (recorded_uri := (root / _DATASET_NOTE).read_text()) != dataset_uri:
        raise ValueError(f"{root} holds results of another dataset, {recorded_uri}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Turn a dataset's documents into token ids, and print how many each stage keeps."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets each stage's result; reuse to resume"
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_resumably(
        spark or start_spark("corpus"), args.data, args.output
    ):
        print(f"{name}: {stage_df.count()} documents", flush=True)


if __name__ == "__main__":
    main()
