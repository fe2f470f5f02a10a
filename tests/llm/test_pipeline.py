"""Tests for the corpus pipeline on synthetic documents that target individual stages."""

import random

import pytest

import corpus_pipeline
from tests.comparison import as_dict
from tests.llm.corpora import random_words, random_sentences, with_conflicting_columns
from tillstar.operators.frames import create_literal_df
from tillstar.storage.scratch import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(60), range(60, 80)
COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING = range(80, 85)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_sentences(rng, 30)
    texts = [random_sentences(rng, 200) for _ in CLEAN] + [
        " | ".join(random_words(rng, 90)) for _ in JUNK
    ]
    texts += [
        texts[0],
        f"{texts[1]} The end.",
        f"{random_sentences(rng, 150)}\n{texts[2][:500]}",
    ]
    texts += [texts[3][:600], f"{random_sentences(rng, 150)} {benchmark_text}"]
    rows = [(i, text, "en", f"src{i % 2}", len(text)) for i, text in enumerate(texts)]
    labels = [(i, int(i in CLEAN)) for i in [*CLEAN, *JUNK]]
    for name, df in {
        "documents": create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir), dict(enumerate(texts))


def test_each_stage_removes_only_its_target_content(spark, corpus):
    corpus_dir, texts = corpus
    documents_df, expected = spark.read.parquet(
        f"{corpus_dir}/documents.parquet"
    ), dict(texts)
    stage_changes = [
        dict.fromkeys(JUNK),
        dict.fromkeys([COPY, NEAR_COPY]),
        {EXCERPT: None, QUOTING: texts[QUOTING][:-500]},
        {LEAKING: None},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, stage_changes):
        result_df = materialise(stage(spark, documents_df, corpus_dir))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert result_df.dtypes == documents_df.dtypes
        assert as_dict(result_df, "doc_id", "text") == expected
        assert result_df.filter("n_chars != length(text)").isEmpty()
        documents_df = result_df

    mixed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.text == expected[row.doc_id] for row in mixed_rows)
    total_words = sum(len(text.split()) for text in expected.values())
    assert sum(row.n_tokens for row in mixed_rows) == pytest.approx(
        0.8 * total_words, abs=200
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("minhash_near_dedup", [None, 1, 2, 3, 4]),
        ("suffix_array_dedup", [None, 3, 3, 4]),
        ("benchmark_decontamination", [None, 1, 2, 3, 3, 4]),
        ("source_mixing", [None, None, 3, 3, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus, name, kept_ids):
    (corpus_dir, texts), stage = corpus, dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, texts[0], None, None, None),
        (1, None, "en", "src1", 0),
        (2, "", "en", None, 0),
    ]
    rows += [(3, texts[1], None, "src1", 1)] * 2
    rows += [(4, random_sentences(random.Random(1), 150_000), "en", "src1", None)]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    result_rows = stage(spark, documents_df, corpus_dir).orderBy("doc_id").collect()
    assert [row.doc_id for row in result_rows] == kept_ids
    assert all(
        row.score == "my score" and row.spans == "my spans" for row in result_rows
    )
    assert stage(spark, documents_df.limit(0), corpus_dir).collect() == []
