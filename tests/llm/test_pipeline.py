import random

import pytest

import corpus_pipeline
from tests.llm.made_up import collect_by_doc_id, documents, generate_prose
from tripfold.storage import scratch

JUNK = range(100, 140)
COPY = 200
NEAR_COPY = 201
LEAK = 202
BLANK = (300, 301)
VERY_LONG = 400


def write_dataset(spark, folder, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": documents(spark, docs),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write a dataset of clean prose plus synthetic documents for each filter to remove."""
    rng = random.Random(17)
    clean = [generate_prose(rng, 200) for _ in range(60)]
    benchmark_text = generate_prose(rng, 25)
    docs = [
        *enumerate(clean),
        *((doc_id, generate_prose(rng, 80).replace(" ", "### ")) for doc_id in JUNK),
    ]
    docs += [(COPY, clean[0].replace(" ", "\n")), (NEAR_COPY, f"{clean[1]} and more")]
    docs += [
        (LEAK, f"{generate_prose(rng, 90)} {benchmark_text[:-3]}"),
        *zip(BLANK, (None, "")),
    ]
    docs += [
        (VERY_LONG, generate_prose(rng, 150_000)),
        (2, clean[2]),
        (None, generate_prose(rng, 50)),
    ]
    labels = [
        *((doc_id, 1) for doc_id in (*range(40), *BLANK)),
        *((doc_id, 0) for doc_id in JUNK[:25]),
    ]
    return write_dataset(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(1, benchmark_text)]
    )


def test_each_filter_removes_expected_documents_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = {row.doc_id for row in docs.select("doc_id").dropna().collect()}
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = stage(spark, docs, data_dir)
        assert filtered_docs.dtypes == docs.dtypes
        removed_ids.append(ids - collect_by_doc_id(filtered_docs).keys())
    assert removed_ids == [set(JUNK), {COPY, BLANK[1]}, {COPY, NEAR_COPY}, {LEAK}]


@pytest.mark.parametrize("name", ["quality_classifier", "decontamination"])
def test_row_level_filters_do_not_shuffle_text(
    spark, data_dir, monkeypatch, capsys, name
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    unique_id_docs = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "doc_id != 2"
    )
    dict(corpus_pipeline.STAGES)[name](spark, unique_id_docs, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_run_encodes_documents_that_pass_all_filters(spark, data_dir):
    encoded = collect_by_doc_id(corpus_pipeline.run(spark, data_dir))
    assert sorted(encoded) == [*range(60), BLANK[0], VERY_LONG]
    for row in encoded.values():
        assert row["round_trips"] and row["n_tokens"] == len(row["token_ids"])


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_dataset(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_failed_job_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_stage(name: str, condition: str):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, filter_docs

    args = ["--data", data_dir, "--output", str(tmp_path)]
    range_stage = make_stage("few", "doc_id BETWEEN 10 AND 19")
    odd_stage = make_stage("odd", "doc_id % 2 = 1")
    failing_stage = make_stage(
        "odd", "assert_true(doc_id < 15, 'made-up power cut') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [range_stage, failing_stage])
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.main(args, spark)
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == ["1-few", "_dataset"]

    capsys.readouterr()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [range_stage, odd_stage])
    corpus_pipeline.main(args, spark)
    assert started_stages == ["few", "odd", "odd"]
    assert capsys.readouterr().out == "1-few: 10 documents\n2-odd: 5 documents\n"


def test_resume_rejects_dataset_mismatch_or_missing_earlier_stage(
    spark, data_dir, tmp_path
):
    (tmp_path / "_dataset").write_text("file:/elsewhere")
    with pytest.raises(ValueError, match="another dataset"):
        next(corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path)))
    (tmp_path / "2-exact_dedup").mkdir()
    with pytest.raises(ValueError, match="not the first stages"):
        next(corpus_pipeline.run_resumably(spark, data_dir, str(tmp_path)))
