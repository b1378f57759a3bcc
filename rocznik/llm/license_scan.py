"""Licence notices in texts, found through a positional index of their rarest words.

How many texts hold each word of the templates is counted over the whole corpus first. A template is then looked up by
its rarest words: each occurrence says where the template would start, and the places on which they agree are checked
for the template's mandatory phrases. Common words are never looked up, so a text without rare licence words costs
little more than being split into words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rocznik.llm.text import ASCII_LOWER, find_words, prefix_hashes, range_hashes, text_chunks

#: Names of licences by label; any place where the words stand one after another counts.
NAMES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Sentences of common notices by label, each with the phrases that must stand in it.
NOTICES = {
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction", ["free of charge", "deal in the software without restriction"]),
    "apache": ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
               ["licensed under the apache license", "except in compliance with the license"]),
    "gpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation", ["redistribute it and or modify it", "free software foundation"]),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            ["source and binary forms", "following conditions are met"]),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            ["for any purpose with or without fee"]),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License", ["mozilla public license"]),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution"]),
}

#: Bytes that end a word, after A-Z are lower-cased: all of ASCII but digits and letters.
_MARKS = np.array([b < 48 or 57 < b < 97 or 122 < b < 128 for b in range(256)])
#: Rarest words by which a notice is looked up, how many must agree, and how many words its place may shift by.
RARE_WORDS, AGREEING, SHIFT = 5, 2, 3
_MATCH = "array<struct<label:string,start:bigint,words:bigint,score:double,by_name:boolean>>"


def _keys(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ASCII_LOWER[data]
    words = find_words(data, at, _MARKS)
    return range_hashes(prefix_hashes(data), words.start, words.end), words.first


def _phrase(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _keys(data, np.array([0, len(data)]))[0]


class Template(NamedTuple):
    label: str
    words: np.ndarray
    phrases: list[np.ndarray]
    by_name: bool


def templates(names: dict[str, str] = NAMES, notices: dict[str, tuple[str, list[str]]] = NOTICES) -> list[Template]:
    named = [Template(label, _phrase(name), [_phrase(name)], True) for label, name in names.items()]
    return named + [Template(label, _phrase(text), [_phrase(p) for p in must], False) for label, (text, must) in notices.items()]


def texts_with_word(docs: DataFrame, vocabulary: np.ndarray, text_col: str = "text") -> tuple[int, np.ndarray]:
    """Number of texts, and for each key of the sorted vocabulary the number of texts that hold the word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(len(vocabulary), np.int64)
        for rows, data, at in text_chunks(batches):
            keys, first = _keys(data, at)
            place = _places(vocabulary, keys)
            hit = np.flatnonzero(place >= 0)
            text = np.searchsorted(first, hit, side="right") - 1
            holding += np.bincount(np.unique(text * len(vocabulary) + place[hit]) % len(vocabulary), minlength=len(vocabulary))
            total += rows.num_rows
        yield pa.record_batch([np.arange(-1, len(vocabulary)), np.concatenate([[total], holding])], names=["word", "texts"])

    parts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "word bigint, texts bigint")
    sums = {row.word: row.texts for row in parts.groupBy("word").agg(F.sum("texts").alias("texts")).collect()}
    return sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(vocabulary))])


def _places(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
    return np.where(vocabulary[place] == keys, place, -1)


class LicenseIndex:
    """Looks up templates in the words of several texts at once."""

    def __init__(self, found: list[Template], total: int, vocabulary: np.ndarray, holding: np.ndarray):
        self.templates, self.vocabulary = found, vocabulary
        self.weight = np.log((total + 1) / (holding + 1)) + 1e-9

    def _by_rarity(self, words: np.ndarray) -> np.ndarray:
        """Places in words, the rarest word first."""
        return np.argsort(-self.weight[_places(self.vocabulary, words)], kind="stable")

    def phrase_starts(self, keys: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        """Where the phrase's words stand one after another in one text."""
        starts = None
        for at in self._by_rarity(phrase):
            if starts is None:
                starts = np.flatnonzero(keys == phrase[at]) - at
                starts = starts[(starts >= 0) & (starts + len(phrase) <= len(keys))]
            else:
                starts = starts[keys[starts + at] == phrase[at]]
        return starts[owner[starts] == owner[starts + len(phrase) - 1]]

    def notice_starts(self, keys: np.ndarray, owner: np.ndarray, template: Template) -> Iterator[tuple[int, float]]:
        """Where rare words agree on a start and every mandatory phrase follows, with the weight share of words in place."""
        rare = self._by_rarity(template.words)[:RARE_WORDS]
        votes = np.concatenate([np.flatnonzero(keys == template.words[at]) - at for at in rare])
        places, agreeing = np.unique(votes, return_counts=True)
        places = places[(agreeing >= AGREEING) & (places >= 0)]
        if not len(places):
            return
        found = [self.phrase_starts(keys, owner, phrase) for phrase in template.phrases]
        weight, before = self.weight[_places(self.vocabulary, template.words)], -len(keys)
        for start in places:
            stop = start + len(template.words) + SHIFT
            inside = [p[(p >= start - SHIFT) & (p < stop) & (owner[p] == owner[start])] for p in found]
            if start - before > SHIFT and all(map(len, inside)):
                own = keys[start : start + len(template.words)]
                yield int(start), float(weight[: len(own)][own == template.words[: len(own)]].sum() / weight.sum())
                before = start

    def matches(self, keys: np.ndarray, first: np.ndarray) -> list[list[tuple]]:
        """For each text its matches (label, start, words, score, by_name), starts counted from the text's first word."""
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        out: list[list[tuple]] = [[] for _ in first[1:]]
        for t in self.templates:
            found = ((int(s), 1.0) for s in self.phrase_starts(keys, owner, t.words)) if t.by_name else self.notice_starts(keys, owner, t)
            for start, score in found:
                text = owner[start]
                out[text].append((t.label, start - int(first[text]), len(t.words), score, t.by_name))
        return out


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", found: list[Template] | None = None) -> DataFrame:
    """(id_col, n_words, matches) for every row of docs; matches is an array of (label, start, words, score, by_name).

    A-Z are lower-cased and words are runs of digits, letters and non-ASCII characters. by_name marks a licence's name, of which
    every place is reported; the others are notices, whose score is the weighted share of their words that stand in place.
    A null text has no words.
    """
    found = found or templates()
    vocabulary = np.unique(np.concatenate([np.concatenate([t.words, *t.phrases]) for t in found]))
    index = LicenseIndex(found, *_with_vocabulary(docs, vocabulary, text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    fields = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("score", pa.float64()), ("by_name", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_chunks(batches):
            keys, first = _keys(data, at)
            named = [[dict(zip(("label", "start", "words", "score", "by_name"), m)) for m in text] for text in index.matches(keys, first)]
            yield pa.record_batch([rows.column("id"), pa.array(np.diff(first)), pa.array(named, fields)], names=[id_col, "n_words", "matches"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(scan, f"`{id_col}` {kind}, n_words bigint, matches {_MATCH}")


def _with_vocabulary(docs: DataFrame, vocabulary: np.ndarray, text_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    total, holding = texts_with_word(docs, vocabulary, text_col)
    return total, vocabulary, holding
