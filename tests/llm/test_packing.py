"""Step groups over the windows of a whole table."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Tokenizer

from rocznik.llm.jobs import tokenizer_file
from rocznik.llm.packing import WordTokenizer
from rocznik.llm.text import text_bytes


def test_texts_cut_into_words_have_the_tokenizers_ids():
    draw, path = random.Random(6), tokenizer_file("word_bpe_49k.json")
    parts = ["It", "'s", "'", "''", "re", "LL", "x", "12", "7", "é", "ß", "×", "÷", "Łódź", "e\u0301", "\u0301", "=\u0338", "…", "一", "²", "½", "\t", "\r\n", " ", "\n", ",", "...", "(", "-", "_",
             "\u00a0", "\U0001f600", "<", "|", ">", "\x00", "İ"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    special = ["a<|endoftext|>b", "<|EndOfText|> c", "x 's<|startoftext|>'s 12"]
    tokenizer = Tokenizer.from_file(path)
    for some in (texts, [t for t in texts if "<|" not in t], special):
        ids, first = WordTokenizer(path).encode(*text_bytes(pa.array(some)))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
