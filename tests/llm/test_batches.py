"""The helpers that cut texts into words and carry them through tasks."""

import pickle
import re
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstar.llm.arrays import HashIndex
from tillstar.llm.batches import broadcast, rebatch_by_group
from tillstar.llm.words import WORD_PATTERN, Words


@settings(max_examples=200)
@given(
    st.lists(st.none() | st.text("aab\0é語 \t\x0b\r\x1c\xa0", max_size=40), max_size=6)
)
def test_words_and_their_hashes_agree_with_the_pattern(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    found = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert found == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(found))
        == len(set(words.hashes()))
        == len(set(zip(found, words.hashes())))
    )


def test_groups_stay_whole_across_batches():
    keys = np.repeat(np.arange(6), [1, 1, 9, 2, 1, 1])
    batches = [pa.table({"key": part}) for part in np.split(keys, [0, 4, 7, 12])]
    tables = rebatch_by_group(
        batches, ["key"], lambda rows: np.ones(len(rows), int), limit=3
    )
    assert [table["key"].to_pylist() for table in tables] == [
        [0, 1, *[2] * 9],
        [3, 3, 4],
        [5],
    ]


def test_a_broadcast_model_works_where_the_package_is_missing():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    script = (
        "import pickle, sys; sys.modules['tillstar'] = None; index = pickle.load(sys.stdin.buffer);"
        "assert index.find(index.hashes[1:])[1].tolist() == [1, 2]"
    )
    sent = broadcast(session, HashIndex(np.arange(3)))
    subprocess.run([sys.executable, "-c", script], input=sent, check=True)
