"""Segmentations against the tokenizer itself and against all ways to cut short texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from rocznik.llm.jobs import tokenizer_file
from rocznik.llm.segmentation import PieceLattice, encoded, piece_scores, vocabulary
from rocznik.llm.word_table import WordTable, joined
from rocznik.tables import read_table
from tests.support import data_dir

MODEL = tokenizer_file("piece_bpe_32k.model")


def test_ids_are_those_of_the_tokenizer(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    odd = ["\n a\n\n  b ", " ", "\n", "▁a ▁ b", "\U0001f600\U0001f600 x", "a" * 300, "tab\tand\r\nline", "", None]
    docs = docs.union(spark.createDataFrame([(-i, t) for i, t in enumerate(odd, 1)], "doc_id BIGINT, text STRING"))
    model, uses = sentencepiece.SentencePieceProcessor(model_file=MODEL), Counter()
    scores = piece_scores(docs, MODEL)
    for row in encoded(docs, MODEL, scores=scores).collect():
        assert row.ids == model.encode(row.text or "")
        assert row.score == pytest.approx(sum(scores[i] for i in row.ids))
        uses.update(row.ids)
    total = sum(uses.values()) + len(scores)
    assert scores == pytest.approx([math.log((uses[i] + 1) / total) for i in range(len(scores))], abs=1e-5)


def test_best_segmentations_equal_all_segmentations(spark):
    """Every way to cut the whole text, over several words, ranked by score."""
    known = vocabulary(MODEL)
    draw = np.random.default_rng(3)
    scores = -np.round(draw.random(len(known.written)) * 2**23) / 2**20

    def ways(text: str) -> list[float]:
        out = [[0.0]]
        for end in range(1, len(text) + 1):
            found = [x + scores[known.pieces[text[start:end]]] for start in range(end) if text[start:end] in known.pieces for x in out[start]]
            if text[end - 1] not in known.pieces:
                found += [x + sum(scores[known.byte_ids[b]] for b in text[end - 1].encode()) for x in out[end - 1]]
            out.append(found)
        return sorted(out[-1], reverse=True)

    texts = ["a", "ab cd", "the library", "to be\nor", "x\U0001f600 in on", "  of", "nn nn nn", "is it so"]
    for row in encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING"), MODEL, n=5, scores=scores).collect():
        want = ways(" " + row.text)[:5]
        assert [row.best_score, *(a.score for a in row.alternatives)] == want
        for way in row.alternatives:
            ids = list(row.best)
            for e in reversed(way.edits):
                ids[e.at : e.at + e.removed] = e.ids
            assert sum(scores[i] for i in ids) == way.score


def test_words_searched_at_once_equal_single_searches():
    draw = random.Random(4)
    pieces = {p: (i, -draw.randrange(1, 99) / 8) for i, p in enumerate(["a", "b", "c", "ab", "bc", "abc", "ca", "aa", "cab", " a", " "])}
    lattice = PieceLattice(pieces, list(range(100, 356)), [-20.0] * 256)
    words = ["".join(draw.choice("abc") for _ in range(draw.randrange(1, 12))) for _ in range(200)] + ["aż", "ż", " ab", "abc" * 30]
    found, at = lattice.two_best(words), 0
    for word, length, (score, loss) in zip(words, found.length, found.measures):
        cuts = lattice.best_cuts(word, 2)
        assert score == cuts[0].score and loss == (cuts[0].score - cuts[1].score if len(cuts) > 1 else math.inf)
        costs = {i: s for i, s in pieces.values()}
        assert sum(costs.get(i, -20.0) for i in found.ids[at : at + length]) == score
        at += length
    assert at == len(found.ids)


def test_many_new_words_are_looked_up_in_small_parts():
    """The arrays of a search grow with the words it gets at once."""
    sizes = []

    def find(words: list[str]):
        sizes.append(len(words))
        return joined([[int(w), len(w)] for w in words])

    table, words = WordTable(find), [str(i) for i in range(40_000)]
    for some in (words[:10], words, words[::-7]):
        ids, at = table.gather(table.rows(pa.array(some).dictionary_encode()))
        assert ids.tolist() == [x for w in some for x in (int(w), len(w))] and at[-1] == len(ids)
    assert sum(sizes) == len(words) and max(sizes) < 20_000
