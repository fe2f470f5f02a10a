"""Tests for the jobs on the sample corpus against reference SQL, labels and source pages."""

import html
import os
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import SPARK_TYPES, as_dict, assert_same_rows
from tillstar.llm import jobs
from tillstar.llm.tables import is_held_out, read_corpus_table
from tillstar.sql import statement


def sample(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.mark.parametrize(
    "name", ["dedupe_word_windows", "dedupe_byte_windows", "group_near_copies"]
)
def test_job_matches_reference_sql(spark, name):
    result_df = getattr(jobs, name)(spark, sample("sf0.01"))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement(name))
        dtypes = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("job", "verdict", "label", "recall"),
    [
        (jobs.score_quality, "predicted", "quality", 0.98),
        (jobs.grade_toxicity, "toxic", "toxic", 0.9),
    ],
)
def test_classifiers_meet_held_out_recall_and_false_positive_targets(
    spark, job, verdict, label, recall
):
    labels_df = read_corpus_table(spark, sample("sf0.1"), "labels").filter(
        is_held_out()
    )
    predictions_df = job(spark, sample("sf0.1")).select(
        "doc_id", F.col(verdict).cast("int").alias("said")
    )
    positive_rates = as_dict(
        predictions_df.join(labels_df, "doc_id").groupBy(label).avg("said"),
        label,
        "avg(said)",
    )
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.02


def test_extracts_article_text_blocks_from_pages(spark):
    pages = as_dict(
        read_corpus_table(spark, sample("sf0.1"), "pages"), "page_id", "html"
    )
    for row in jobs.extract_page_texts(spark, sample("sf0.1")).collect():
        article = re.search("(?s)<article>(.*)</article>", pages.pop(row.page_id))[1]
        parts = re.split("<[^>]*>", article)
        expected_text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (row.text, row.n_chars) == (expected_text, len(expected_text))
    assert not pages


def test_training_mix_matches_token_budget_and_domain_weights(spark):
    rows = (
        read_corpus_table(spark, sample("sf0.1"), "documents").select("text").collect()
    )
    token_budget = jobs.TRAINING_MIX.corpus_share * sum(
        len(row.text.split()) for row in rows
    )
    domain_tokens_df = (
        jobs.draw_training_mix(spark, sample("sf0.1")).groupBy("domain").sum("n_tokens")
    )
    expected = {
        "web": 0.5 * token_budget,
        "news": 0.3 * token_budget,
        "books": 0.2 * token_budget,
    }
    assert as_dict(domain_tokens_df, "domain", "sum(n_tokens)") == pytest.approx(
        expected, rel=0.02
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.count_tokens, "documents"), (jobs.group_close_embeddings, "embeddings")],
)
def test_job_returns_one_non_null_result_per_input_row(spark, job, table):
    input_count = read_corpus_table(spark, sample("sf0.001"), table).count()
    assert job(spark, sample("sf0.001")).dropna().count() == input_count
