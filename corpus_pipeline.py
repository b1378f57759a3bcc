"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents that the next one works on; the last returns
the sequences. `run` writes every stage's result to the session's shared folder and reads it again, so that a lost
executor repeats one stage at most.

Documents may have further columns, repeated rows and nulls anywhere; all stages but the last keep the columns. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rocznik.llm.jobs import tokenizer_file
from rocznik.llm.packing import packed_sequences
from rocznik.llm.quality_rules import quality_rules
from rocznik.llm.repeated_passages import without_repeats
from rocznik.llm.secret_scan import masked, secret_spans
from rocznik.llm.simhash import near_duplicates
from rocznik.llm.storage import find_package, saved, written
from rocznik.tables import read_table

#: Passages of about 50 words are this long at least, in texts of short words too.
PASSAGE_BYTES = 240


def _row_key(docs: DataFrame) -> Column:
    """Tells rows with different content apart; those with an id come first, by id."""
    columns = [docs[f"`{c}`"] for c in docs.columns]
    return F.struct(F.isnull(docs["doc_id"]).alias("no_id"), docs["doc_id"].alias("id"), F.xxhash64(*columns).alias("hash"))


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars, where there is one, counted again."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    find_package(spark)
    key = _row_key(docs)
    judged = quality_rules(docs.select(key.alias("key"), "text", "lang", "source"), carry=["key"])
    rejected = written(spark, judged.where("not kept").select("key").distinct(), "rejected_documents")
    return docs.join(rejected, key == rejected["key"], "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    find_package(spark)
    key = _row_key(docs)
    groups = saved(near_duplicates(docs.select(key.alias("key"), "text"), shingle_words=4, max_bits=4, id_col="key"))
    copies = written(spark, groups.where("key <> component_id").select("key").distinct(), "near_duplicates")
    firsts = docs.join(copies, key == copies["key"], "left_anti")
    # A row that is repeated in all columns is its own copy, under the same key.
    again = groups.where("key = component_id").groupBy("key").count().where("count > 1").select("key")
    again = written(spark, again, "repeated_rows")
    if again.isEmpty():
        return firsts
    once = firsts.join(again, key == again["key"], "left_anti")
    return once.unionByName(firsts.join(again, key == again["key"], "left_semi").dropDuplicates())


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of PASSAGE_BYTES or more that occur elsewhere too."""
    find_package(spark)
    return _with_length(without_repeats(docs, PASSAGE_BYTES), docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every credential masked."""
    found = secret_spans(docs)
    return _with_length(found.withColumn("text", masked(F.col("text"), F.col("found"))), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    find_package(spark)
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", documents_without_repeats),
    ("secrets", documents_without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
