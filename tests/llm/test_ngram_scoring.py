"""Chances of words after a word that no learning text has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rocznik.llm.ngram_scoring import END, LogCountFilter, _bit_places, _token_levels, score_texts


def test_unknown_words_leave_the_whole_chance_to_single_words(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "q"), (3, "q q")], "doc_id INT, text STRING")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 1).collect()}
    # Four tokens are learnt, three of them different; an unknown word has half a count.
    assert 10 ** (score[3] - score[2]) == pytest.approx(0.5 / (4 + 0.5 * 3 + 1))


def test_each_ngram_of_a_chunk_is_looked_up_once():
    class Model:
        asked = []

        def levels(self, keys):
            self.asked.append(len(keys))
            return (keys % np.uint64(50)).astype(np.uint8)

    keys, first = np.array([7, 8, 7, 8, END, END], np.uint64), np.array([0, 5, 6])
    rows = pa.record_batch([pa.array([None, None], pa.binary())], names=["levels"])
    levels = _token_levels(Model(), rows, keys, first)
    assert Model.asked == [3, 5]  # the pairs are END 7, 7 8, 8 7, 8 END and END END
    assert levels[:, 0].tolist() == (keys % np.uint64(50)).tolist() and levels[1, 1] == levels[3, 1]


def test_levels_end_at_the_first_that_is_missing():
    bits, keys = np.zeros((4, 1 << 12), bool), np.arange(1, 9, dtype=np.uint64) << np.uint64(61)
    for key, levels in zip(keys, [[], [1], [1, 2, 3], [2, 3], [1, 3], [1, 2], [1], []]):
        for level in levels:
            for place in _bit_places(np.array([key]), level, bits.shape[1]):
                bits[int(key) >> 62, place] = True
    packed = np.packbits(bits, axis=1, bitorder="little")
    assert LogCountFilter(packed, 0, 4).levels(keys).tolist() == [0, 1, 3, 0, 1, 2, 1, 0]
    assert LogCountFilter(packed[1:3], 1, 4).levels(keys).tolist() == [0, 1, 3, 0, 1, 0, 0, 0]
