"""Corpus jobs over a folder of tables: each runs one operator on a whole table and returns its result.

Each takes a SparkSession and the folder that holds documents.parquet and embeddings.parquet. Vocabulary files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.llm.decontamination import benchmark_matches
from rocznik.llm.embedding_links import embedding_links
from rocznik.llm.license_scan import license_matches
from rocznik.llm.ngram_scoring import score_texts
from rocznik.llm.packing import packed_sequences
from rocznik.llm.personal_data import KINDS, PATTERNS as PERSONAL, personal_data
from rocznik.llm.quality_rules import quality_rules
from rocznik.llm.repeated_passages import without_repeats
from rocznik.llm.secret_scan import PATTERNS as SECRETS, secret_spans
from rocznik.llm.segmentation import decoded, encoded
from rocznik.llm.simhash import near_duplicates
from rocznik.llm.source_divergence import source_divergence
from rocznik.llm.spans import spans_text
from rocznik.llm.storage import find_package
from rocznik.session import with_small_batches
from rocznik.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder of TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(find_package(spark), base, "documents")


def _size(spans: Column) -> Column:
    return F.size(spans).cast("long")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more: links, group and the one to keep, per vector."""
    return embedding_links(read_table(find_package(spark), base, "embeddings"), threshold=0.93)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes or more that occur elsewhere too."""
    return without_repeats(_documents(spark, base), with_text=False).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(_documents(spark, base), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The tokenizer's ids of each document, its four most probable segmentations, and whether the best one decodes to the document again."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = decoded(encoded(_documents(with_small_batches(spark), base), model, n=4), model, "best")
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", _size(F.col("ids")).alias("n_pieces"), "ids", "score", "best", "best_score", "alternatives", restored.alias("restored"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    named = F.filter("matches", lambda m: m["by_name"])
    starts = F.transform(named, lambda m: m["start"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return license_matches(_documents(spark, base)).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), _size(named).alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts by known format, and the place of everything found."""
    return personal_data(_documents(spark, base)).select(
        "doc_id", *(_size(F.col(kind)).alias(f"n_{kind}") for kind in PERSONAL),
        F.sha2(spans_text(F.concat(*PERSONAL)), 256).alias("base_sha256"), spans_text(F.concat(*KINDS)).alias("spans"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document under models learnt from six sevenths of the documents."""
    learns = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(_documents(spark, base), learns).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules(_documents(spark, base)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: counts by known format, and the place of everything found."""
    count = lambda kind: _size(F.filter("known", lambda s: s["kind"] == kind)).alias(f"n_{kind}")
    return secret_spans(_documents(spark, base)).select(
        "doc_id", *map(count, SECRETS), F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 2048 tokens."""
    return packed_sequences(_documents(spark, base), tokenizer_file("word_bpe_49k.json"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in passages of ten words that a benchmark item has too, and in which items."""
    found = benchmark_matches(_documents(spark, base), read_table(spark, base, "benchmark"), window=10, with_text=False)
    return found.select("doc_id", "n_words", "n_hit", _size(F.col("items")).alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def source_differences(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words differ from those of every other source of its language, and which terms it prefers."""
    return source_divergence(_documents(spark, base), min_docs=3, top_terms=200)
