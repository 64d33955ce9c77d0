import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tripfold.llm.quality import (
    FtrlOptimizer,
    TrainingConfig,
    extract_hashed_features,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return one of three low-quality variants of the text, chosen at random."""
    words = text.split()
    uppercased = [f"{word.upper()}!!" for word in words]
    pipe_separated = [f"{word} |" for word in words]
    return " ".join(rng.choice([uppercased, pipe_separated, sorted(words[:4] * 15)]))


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Generate texts keyed by document ID, corrupting every third one."""
    rng = random.Random(11)
    return {
        doc_id: (
            generate_prose(rng, 60)
            if doc_id % 3
            else corrupt_text(rng, generate_prose(rng, 60))
        )
        for doc_id in range(600)
    }


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (2, 7), (4, 1), (9_999, 0)]
    return spark.createDataFrame(
        [*((doc_id, min(doc_id % 3, 1)) for doc_id in range(400)), *edge_cases],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, texts, labels):
    return train_quality_model(
        documents(spark, texts.items()), labels, training=TrainingConfig(300, 100)
    )


def test_filters_unlabelled_documents_by_quality(spark, texts, model):
    docs = documents(spark, texts.items()).filter("doc_id >= 400")
    filtered_docs = model.keep(docs, 0.3)
    assert filtered_docs.columns == docs.columns
    assert sorted(collect_by_doc_id(filtered_docs)) == [
        doc_id for doc_id in range(400, 600) if doc_id % 3
    ]


def test_training_is_independent_of_row_order(spark, texts, labels, model):
    docs = documents(spark, reversed(texts.items())).repartition(7)
    retrained = train_quality_model(
        docs, labels.repartition(5), training=TrainingConfig(300, 100)
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_scores_each_row_independently_using_full_text(spark, model):
    clean_text = generate_prose(random.Random(12), 3_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_text),
        (20, clean_text),
        (None, clean_text),
    ]
    rows.append((21, clean_text + " SALE!!" * 300_000))
    scored = model.score(documents(spark, rows)).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    bias_only_score = 1 / (1 + math.exp(-model.weights[-1]))
    assert scores[0] == scores[1] == scores[2] == pytest.approx(bias_only_score)
    assert scores[None] == scores[20] > 0.7 > 0.3 > scores[21]


def test_untrained_model_scores_one_half(spark, labels):
    untrained = train_quality_model(documents(spark, []), labels)
    assert untrained.score(documents(spark, [(1, "some text")])).first().score == 0.5
    assert untrained.score(documents(spark, [])).isEmpty()


def test_features_are_independent_of_other_texts_in_batch():
    row_indices, batch_features, batch_values = extract_hashed_features(
        pa.array(["a b", "b b c", "", "c"])
    )
    _, single_features, single_values = extract_hashed_features(pa.array(["b b c"]))
    assert batch_features[row_indices == 1].tolist() == single_features.tolist()
    assert batch_values[row_indices == 1].tolist() == single_values.tolist()


def test_ftrl_update_matches_manual_calculation():
    optimizer = FtrlOptimizer(3, TrainingConfig(alpha=0.5, beta=1.0, l1=0.1, l2=1.0))
    optimizer.update(np.array([0, 1]), np.array([2.0, 0.1]), target=1)
    # The gradients are -1 and -0.05. The first weight is (1 - 0.1) / ((1 + 1) / 0.5 + 1).
    assert optimizer.weights().tolist() == pytest.approx([0.18, 0, 0])
