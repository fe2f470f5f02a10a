"""Tests for token counts against the unigram model of the ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    random_sentences,
    with_conflicting_columns,
)
from tillstar.llm.jobs import TOKENIZER_FILE
from tillstar.llm.token_counts import (
    TokenCounter,
    Vocabulary,
    read_vocabulary,
    token_count,
)


def build_reference_model(vocabulary: Vocabulary) -> Unigram:
    fallback_tokens = [
        ("<unk>", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
    ]
    return Unigram(
        [*fallback_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_on_random_vocabularies_with_ties_and_unknown_tokens(
    byte_fallback,
):
    rng, alphabet = random.Random(0), "abc é語"
    for _ in range(300):
        pieces = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(25)
        ]
        scores = {
            piece: -float(rng.choice([len(piece), rng.randint(1, 30)]))
            for piece in pieces
        }
        vocabulary = Vocabulary(scores, byte_fallback)
        texts = [
            "".join(rng.choices([*pieces, *alphabet], k=rng.randint(0, 12)))
            for _ in range(30)
        ]
        expected = [
            len(build_reference_model(vocabulary).tokenize(text)) for text in texts
        ]
        assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert TokenCounter(Vocabulary(scores)).count(pa.array(["abcd"])).tolist() == [3]


def test_counts_match_reference_on_real_vocabulary_with_edge_case_rows(spark):
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    rng = random.Random(1)
    model = build_reference_model(vocabulary)
    texts = [
        None,
        "",
        " ",
        "a   b\n\n\tc ",
        "日本語 🦜 ▁x\0",
        "x" * 3000,
        random_sentences(rng, 200_000),
    ]
    rows = [
        *enumerate(texts + [random_sentences(rng, 50) for _ in range(30)]),
        *[(None, "Twice.")] * 2,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (doc_id, len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0)
        for doc_id, text in rows
    ]
    assert_same_rows(
        documents_df.select("doc_id", token_count(spark, vocabulary)), expected
    )
    assert (
        make_documents_df(spark, []).select(token_count(spark, vocabulary)).collect()
        == []
    )
