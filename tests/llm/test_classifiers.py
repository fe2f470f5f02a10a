"""Tests for the quality and toxicity classifiers against held-out data and reference results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import as_dict
from tests.llm.corpora import (
    make_documents_df,
    random_words,
    random_sentences,
    with_conflicting_columns,
)
from tillstar.llm.arrays import lengths_to_offsets
from tillstar.llm.ordinal import fit_ordinal
from tillstar.llm.quality import (
    SHARPNESS,
    fit_quality_model,
    quality_score,
    term_frequencies,
)
from tillstar.llm.toxicity import fit_toxicity_model, score_toxicity
from tillstar.llm.training import sample_labelled_documents
from tillstar.operators.frames import create_literal_df

# Synthetic insults, keyed by severity grade.
INSULTS = {1: ["blorp", "snerd"], 2: ["grunk", "fwaz"], 3: ["krull", "vrex"]}


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int").selectExpr(
        "doc_id", "grade AS quality", "grade AS toxic"
    )


def random_junk_text(rng: random.Random) -> str:
    words = random_words(rng, rng.randint(20, 200))
    return rng.choice(
        [
            " >> ".join(words),
            " ".join(f"{word.upper()}?!" for word in words),
            " ".join(str(rng.randrange(10**6)) for _ in words),
            "\n".join([random_sentences(rng, 12)] * 15),
            f"{words[0]} " * len(words),
        ]
    )


def graded_text(rng: random.Random, grade: int, length: int) -> str:
    words = random_words(rng, length)
    if grade:
        words.insert(
            rng.randrange(length), rng.choice(INSULTS[grade]).capitalize() + "!"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def quality(spark):
    """Return texts, their boolean quality labels and a model trained on the first 300 labels."""
    rng = random.Random(0)
    labels = [rng.random() < 0.7 for _ in range(500)]
    texts = [
        (
            random_sentences(rng, rng.randint(10, 400))
            if is_good
            else random_junk_text(rng)
        )
        for is_good in labels
    ]
    labels_df = make_labels_df(spark, enumerate(map(int, labels[:300])))
    return (
        texts,
        labels,
        fit_quality_model(make_documents_df(spark, enumerate(texts)), labels_df),
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    """Return texts, their severity grades and a model trained on the first 900 grades."""
    rng = random.Random(1)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=1200)
    texts = [graded_text(rng, grade, rng.randint(5, 150)) for grade in grades]
    labels_df = make_labels_df(spark, enumerate(grades[:900]))
    return (
        texts,
        grades,
        fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df),
    )


def quality_scores(spark, model, texts) -> list[float]:
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    scores = as_dict(
        docs_df.withColumn("score", quality_score(spark, model)), "doc_id", "score"
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


def test_predicts_quality_on_held_out_rows(spark, quality):
    texts, labels, model = quality
    scores = np.array(quality_scores(spark, model, texts[300:]))
    assert np.mean((scores >= 0.7) == labels[300:]) >= 0.98


def test_quality_scores_match_brute_force_knn(spark, quality):
    texts, rng = quality[0], random.Random(2)
    labels_df = make_labels_df(
        spark, [(doc_id, rng.randint(0, 1)) for doc_id in range(300)]
    )
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)), labels_df, neighbours=5
    )
    expected = []
    for similarities in (
        model.embed(term_frequencies(pa.array(texts[300:]))) @ model.vectors.T
    ):
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(
                model.labels[nearest], weights=similarities[nearest] ** SHARPNESS
            )
        )
    assert quality_scores(spark, model, texts[300:]) == pytest.approx(expected)


def test_quality_handles_null_empty_and_very_long_texts(spark, quality):
    clean_prefix = random_sentences(random.Random(3), 30_000)
    texts = [None, "", " \n", clean_prefix, clean_prefix + " SPAM?!" * 500_000]
    assert quality_scores(spark, quality[2], texts) == pytest.approx(
        [0, 0, 0, 1, 0], abs=0.2
    )


def test_knn_includes_all_tied_neighbours(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "The same text.") for doc_id in range(4)]
    )
    model = fit_quality_model(
        docs_df, make_labels_df(spark, enumerate([1, 1, 1, 0])), neighbours=1
    )
    assert quality_scores(spark, model, ["The same text."]) == pytest.approx([0.75])


def test_sampling_respects_row_limit_and_skips_null_or_conflicting_labels(spark):
    doc_rows = [(None, "x"), (1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None)]
    label_rows = [(None, 1), (1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 1)]
    docs_df = with_conflicting_columns(make_documents_df(spark, doc_rows))
    labels_df = with_conflicting_columns(make_labels_df(spark, label_rows))
    sample = sample_labelled_documents(
        docs_df, labels_df, "toxic", F.col("text"), most_rows=9
    )
    assert sample.to_pydict() == {
        "doc_id": [1, 4],
        "label": [1, 0],
        "features": ["a", None],
    }
    assert (
        len(
            sample_labelled_documents(
                docs_df, labels_df, "toxic", F.col("text"), most_rows=1
            )
        )
        == 1
    )


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(4)
    weights = np.array([2.0, 0.0, 1.0, 3.0, 0.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    features = rng.random((20_000, 5)) < 0.3
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        np.nonzero(features)[1],
        lengths_to_offsets(features.sum(axis=1)),
        grades,
        np.full(5, 0.1),
    )
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_severity_grades_on_held_out_rows(spark, toxicity):
    texts, grades, model = toxicity
    predictions = score_toxicity(
        make_documents_df(spark, list(enumerate(texts))[900:]), model
    ).collect()
    assert np.mean([row.grade == grades[row.doc_id] for row in predictions]) >= 0.98
    assert (
        np.mean([abs(row.severity - grades[row.doc_id]) for row in predictions]) < 0.1
    )


def test_binary_labels_can_be_split_into_mild_and_severe(spark):
    rng = random.Random(5)
    insults = sum(INSULTS.values(), [])
    counts = rng.choices([0, 1, 4], [6, 2, 1], k=600)
    texts = [
        " ".join(random_words(rng, 30) + rng.sample(insults, count)) for count in counts
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    labels_df = make_labels_df(
        spark, enumerate(min(count, 1) for count in counts[:500])
    )
    model = fit_toxicity_model(docs_df, labels_df, split_top_grade=True)
    grades = as_dict(score_toxicity(docs_df, model), "doc_id", "grade")
    assert [grades[doc_id] for doc_id in range(500, 600)] == [
        min(n, 2) for n in counts[500:]
    ]


def test_toxicity_handles_edge_case_rows_and_insult_at_end_of_long_text(
    spark, toxicity
):
    long_text = " ".join(random_words(random.Random(6), 2000) * 150)
    rows = [
        (None, "vrex"),
        (1, None),
        (2, ""),
        (3, "blorp"),
        (3, "blorp"),
        (4, f"{long_text} krull"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "toxic", F.lit("mine")
    )
    scored_df = score_toxicity(docs_df, toxicity[2])
    assert scored_df.columns == [
        *docs_df.columns[:-1],
        "severity",
        "p_toxic",
        "grade",
        "toxic",
    ]
    assert [row.grade for row in scored_df.orderBy("doc_id").collect()] == [
        3,
        0,
        0,
        1,
        1,
        3,
    ]


def test_models_default_to_high_quality_and_non_toxic_without_labels(spark):
    empty_df = make_documents_df(spark, [])
    labels_df = make_labels_df(spark, [])
    assert quality_scores(
        spark, fit_quality_model(empty_df, labels_df), ["Words.", ""]
    ) == [1, 0]
    model = fit_toxicity_model(empty_df, labels_df, split_top_grade=True)
    assert score_toxicity(empty_df, model).collect() == []
    assert score_toxicity(make_documents_df(spark, [(1, "vrex")]), model).first()[
        2:
    ] == (0, 0, 0, False)
