"""Texts as pieces of a SentencePiece vocabulary: the tokenizer's own ids, the most probable segmentations, and back.

The tokenizer joins pieces by merge ranks, which are no probabilities. How often it uses each piece over the whole corpus
gives every piece a probability, and a segmentation the product of its pieces'.

All ways to cut a word into pieces form a lattice. A forward Viterbi pass gives the best score up to every place in it;
these scores are exact heuristics for an A-star search from the word's end, which therefore finds the segmentations in
falling order of score. No piece reaches from one word into the next, so the best segmentations of a text are the best
one of each word with the cheapest exchanges in a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.text import CHUNK_BYTES, mixed, text_bytes, text_chunks
from rocznik.llm.word_table import Found, WordTable, cut_texts, joined, merged, runs

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_EDITS = "array<struct<score:double,edits:array<struct<at:int,removed:int,ids:array<int>>>>>"
_EDIT_TYPE = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct([
    ("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
#: Scores are multiples of this, so that sums are exact and equal segmentations tie.
_SCORE_STEP = 2.0**-20
#: Words up to this length are searched many at once.
_SHORT_WORD = 48
_CACHED_CUTS = 20_000
_CACHED_WORDS = 200_000
_RADIX = np.uint64(0x9E3779B97F4A7C15)


class Cut(NamedTuple):
    """One way to cut a word: the sum of its pieces' scores, and their ids."""

    score: float
    ids: tuple[int, ...]


class PieceLattice:
    """Segmentations over pieces with scores; a blank in a piece stands for a blank in the text.

    A character that no piece holds is written as its bytes, each with the id and the score of that byte.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], byte_scores: Sequence[float] = (0.0,) * 256):
        if any("\n" in p or " " in p.lstrip(" ") for p in pieces if p != "\n"):
            raise ValueError("a piece of the vocabulary reaches over the end of a word")
        self.pieces, self.byte_ids, self.byte_scores = pieces, byte_ids, byte_scores
        self.longest = max(map(len, pieces), default=1)
        self.letters = {p for p in pieces if len(p) == 1}
        self.known: dict[tuple[str, int], list[Cut]] = {}
        # Pieces by the hash of their characters, and which leading bits of a hash any piece has.
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_ids = np.array([i for i, _ in pieces.values()], np.int32)[order]
        self.key_scores = np.array([s for _, s in pieces.values()], np.float64)[order]
        self.leading = np.zeros(1 << 22, bool)
        self.leading[self.keys >> np.uint64(42)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * int(_RADIX) + ord(letter) + 1) % 2**64
        return int(mixed(np.array([value], np.uint64))[0])

    def _edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each place in the word, the pieces that end there: (start, score, ids)."""
        out = [[]]
        for end in range(1, len(word) + 1):
            found = [(start, piece[1], (piece[0],)) for start in range(max(0, end - self.longest), end) if (piece := self.pieces.get(word[start:end]))]
            if not found or found[-1][0] != end - 1:
                written = word[end - 1].encode()
                found.append((end - 1, sum(self.byte_scores[b] for b in written), tuple(self.byte_ids[b] for b in written)))
            out.append(found)
        return out

    def best_cuts(self, word: str, n: int) -> list[Cut]:
        """The n best segmentations of a word, or all if there are fewer, best first."""
        edges, best = self._edges(word), [0.0]
        for found in edges[1:]:
            best.append(max(best[start] + score for start, score, _ in found))
        # (falling total, place, order of arrival, score behind the place, pieces behind it); of equal totals the furthest goes first
        heap, arrival, out = [(-best[-1], len(word), 0, 0.0, None)], 0, []
        while heap and len(out) < n:
            _, place, _, behind, chain = heappop(heap)
            if place == 0:
                ids = []
                while chain:
                    ids += chain[0]
                    chain = chain[1]
                out.append(Cut(behind, tuple(ids)))
                continue
            for start, score, piece in edges[place]:
                arrival += 1
                heappush(heap, (-(best[start] + score + behind), start, arrival, score + behind, (piece, chain)))
        return out

    def cached_cuts(self, word: str, n: int) -> list[Cut]:
        """best_cuts, kept for words that come again."""
        found = self.known.get((word, n))
        if found is None:
            if len(self.known) >= _CACHED_CUTS:
                self.known = {}
            found = self.known[word, n] = self.best_cuts(word, n)
        return found

    def two_best(self, words: list[str]) -> Found:
        """The best segmentation of each word, measured by its score and by what the second best loses (infinite if there is none)."""
        plain = np.array([len(w) <= _SHORT_WORD and self.letters.issuperset(w) for w in words], bool)
        short = self._two_best_at_once([w for w, p in zip(words, plain) if p])
        cuts = [self.best_cuts(w, 2) for w, p in zip(words, plain) if not p]
        losses = np.array([(c[0].score, c[0].score - c[1].score if len(c) > 1 else np.inf) for c in cuts]).reshape(-1, 2)
        return merged(short, joined([list(c[0].ids) for c in cuts])._replace(measures=losses), plain)

    def _two_best_at_once(self, words: list[str]) -> Found:
        """two_best for words of which every character is a piece: one Viterbi pass over all of them, place by place."""
        if not words:
            return Found(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, 2)))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        length = np.fromiter(map(len, words), np.int64, len(words))
        word, end = np.repeat(np.arange(len(words)), length), np.cumsum(length)
        here, value, edges = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        for size in range(1, min(self.longest, _SHORT_WORD) + 1):
            fits = here + size <= end[word[here]]
            here, value = here[fits], value[fits] * _RADIX
            value += letters[here + size - 1]
            key = mixed(value)
            maybe = np.flatnonzero(self.leading[key >> np.uint64(42)])
            piece = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
            hit = self.keys[piece] == key[maybe]
            edges.append((here[maybe[hit]], np.full(hit.sum(), size), piece[hit]))
        at, size, piece = map(np.concatenate, zip(*edges))
        # Every word has one node more than letters; edges go by the place where they end, then by size, so none meets another.
        order = np.lexsort((size, at - (end - length)[word[at]] + size))
        at, size, piece = at[order], size[order], piece[order]
        place = at - (end - length)[word[at]] + size
        source = at + word[at]
        target, score = source + size, self.key_scores[piece]
        first = end - length + np.arange(len(words))
        best, second, back = (np.full(len(letters) + len(words), x) for x in (-np.inf, -np.inf, -1))
        best[first] = 0.0
        steps = np.concatenate([[0], np.flatnonzero((np.diff(place) != 0) | (np.diff(size) != 0)) + 1, [len(at)]])
        for a, b in zip(steps[:-1], steps[1:]):
            s, t = source[a:b], target[a:b]
            new, old = best[s] + score[a:b], best[t]
            second[t] = np.maximum(np.minimum(old, new), np.maximum(second[t], second[s] + score[a:b]))
            best[t] = np.maximum(old, new)
            back[t[new > old]] = np.flatnonzero(new > old) + a
        last = first + length
        node, who, found = last, np.arange(len(words)), []
        while len(who):
            edge = back[node]
            found.append((who, self.key_ids[piece[edge]]))
            inside = source[edge] != first[who]
            node, who = source[edge][inside], who[inside]
        who, ids = map(np.concatenate, zip(*reversed(found)))
        return Found(ids[np.argsort(who, kind="stable")], np.bincount(who, minlength=len(words)), np.stack([best[last], best[last] - second[last]], axis=1))

    def others(self, words: list[str], at: np.ndarray, total: float, n: int) -> list[dict]:
        """The n best segmentations of a text after its best, as edits of that one, from the words that may differ in them."""
        cuts = [self.cached_cuts(word, n + 1) for word in words]
        choices: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i, cut in enumerate(cuts):
            choices = nsmallest(n + 1, ((loss + cut[0].score - c.score, (*changed, (i, k)) if k else changed)
                                        for loss, changed in choices for k, c in enumerate(cut)), key=lambda c: c[0])
        return [{"score": total - loss, "edits": [{"at": at[i], "removed": len(cuts[i][0].ids), "ids": cuts[i][k].ids} for i, k in changed]}
                for loss, changed in choices if changed][:n]


class Vocabulary(NamedTuple):
    """A model file: the text of each piece (none for control pieces), the id of each byte, and the tokenizer."""

    pieces: dict[str, int]
    byte_ids: list[int]
    written: list[bytes]
    model: sentencepiece.SentencePieceProcessor

    def own_ids(self, words: list[str]) -> Found:
        """The tokenizer's ids of words that may start with a blank. Nothing joins with a line break, which keeps the first blank apart."""
        return joined(self.model.encode(["\n" + w for w in words], num_threads=1), skip=2)


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, written = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            written.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            written.append(b"")
        else:
            piece = piece.replace(_SPACE_MARK, " ")
            pieces[piece] = i
            written.append(piece.encode())
    return Vocabulary(pieces, byte_ids, written, model)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words with the blanks before them, line breaks alone, and each text's first word. A text that is not empty gets a blank in front."""
    texts = pc.fill_null(texts, "")
    data, at = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    line, blank = data == 10, data == 32
    starts = line.copy()
    starts[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
    return cut_texts(data, at, starts)


def piece_scores(docs: DataFrame, model_file: str, text_col: str = "text") -> np.ndarray:
    """Log-probability of every piece, from how often the tokenizer uses it in all texts, with one use added to each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model_file)
        table, n = WordTable(known.own_ids, most=_CACHED_WORDS), np.zeros(len(known.written), np.int64)
        for part, _, _ in text_chunks(batches, size=CHUNK_BYTES):
            n += np.bincount(table.gather(table.rows(_words(part.column("text"))[0]))[0], minlength=len(n))
        used = np.flatnonzero(n)
        yield pa.record_batch([used, n[used]], names=["id", "n"])

    parts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "id bigint, n bigint")
    n = np.ones(len(vocabulary(model_file).written))
    for row in parts.groupBy("id").agg(F.sum("n").alias("n")).collect():  # a row for each piece of the vocabulary at most
        n[row.id] += row.n
    return np.round(np.log(n / n.sum()) / _SCORE_STEP) * _SCORE_STEP


def encoded(docs: DataFrame, model_file: str, n: int = 4, scores: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, text_col, ids, score, best, best_score, alternatives) for every row of docs.

    ids are the tokenizer's own. best is the segmentation with the highest sum of piece scores, and alternatives holds the
    next n - 1: each has its score and its edits, which replace `removed` ids from place `at` of the best one by others.
    Without `scores`, a number for each piece, they are learnt from docs. A null or empty text has no ids, score 0 and no
    alternatives. Repeated rows and rows without an id are encoded like any other. The tokenizer takes the character U+2581
    for a blank; best keeps it, as bytes.
    """
    scores = piece_scores(docs, model_file, text_col) if scores is None else scores

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model_file)
        lattice = PieceLattice({p: (i, float(scores[i])) for p, i in known.pieces.items()}, known.byte_ids, scores[known.byte_ids].tolist())
        table = WordTable(known.own_ids, lattice.two_best, most=_CACHED_WORDS)
        for part, _, _ in text_chunks(batches, size=CHUNK_BYTES):
            words, first = _words(part.column("text"))
            rows = table.rows(words)
            ids, at = table.gather(rows)
            total = np.concatenate([[0.0], np.cumsum(scores[ids])])[at[first]]
            best, best_at = table.gather(rows, 1)
            score, loss = table.found[1].measures[rows].T if len(rows) else np.zeros((2, 0))
            best_total = np.diff(np.concatenate([[0.0], np.cumsum(score)])[first])
            others = []
            for t, (a, b) in enumerate(zip(first[:-1], first[1:])):
                # Only the n - 1 words with the cheapest second choice can differ in the n best segmentations.
                open_ = a + (np.argpartition(loss[a:b], n - 2)[: n - 1] if 1 < n <= b - a else np.arange((b - a) * (n > 1)))
                open_ = np.sort(open_[loss[open_] < np.inf])
                others.append(lattice.others(words.take(pa.array(open_)).to_pylist(), best_at[open_] - best_at[a], best_total[t], n - 1))
            lists = (pa.ListArray.from_arrays(pa.array(places[first], pa.int32()), pa.array(found, pa.int32())) for found, places in ((ids, at), (best, best_at)))
            yield pa.record_batch([*part.columns, next(lists), np.diff(total), next(lists), best_total, pa.array(others, _EDIT_TYPE)],
                                  names=["id", "text", "ids", "score", "best", "best_score", "alternatives"])

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = picked.mapInArrow(cut, f"id {kind}, text string, ids array<int>, score double, best array<int>, best_score double, alternatives {_EDITS}")
    return out.withColumnsRenamed({"id": id_col, "text": text_col})


def decoded(rows: DataFrame, model_file: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Every row with the text that its ids stand for in column `into`; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def put_together(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        written = pa.array(vocabulary(model_file).written, pa.binary())
        for ids in columns:
            data, at = text_bytes(written.take(ids.flatten()))
            ends = at[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))])]
            yield pa.array([data[a + 1 : b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])], pa.string())  # without the blank in front

    return rows.drop(into).withColumn(into, put_together(F.col(f"`{ids_col}`")))
