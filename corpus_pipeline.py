"""Preparing a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``; packing returns the
pieces of the finished token sequences. :func:`run` writes every stage to shared
storage and reads it again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofriends.llm.decontaminate import benchmark_leaks
from cofriends.llm.near_copies import near_copy_groups
from cofriends.llm.packing import pack_documents
from cofriends.llm.queries import END_ID, tokenizer_file
from cofriends.llm.repeats import remove_repeats
from cofriends.llm.shared import written
from cofriends.llm.toxicity import learn_toxicity, score_toxicity
from cofriends.sources import read_table

#: Few, since the stages of the next run share their Python processes with the tokenizer's cache.
CACHED_WORDS = 50_000
#: Little, since packing starts in processes that still hold memory of the stages before it.
TEXT_BYTES = 2 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labelled ones, does not reject."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    scored = score_toxicity(docs, learn_toxicity(docs.select("doc_id", "text"), labels), keep=docs.columns)
    return scored.where("score < 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    dropped = near_copy_groups(docs, least_percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; one with nothing left goes.

    Texts without such a passage stay as they are, white space included.
    """
    cut = remove_repeats(docs, keep=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers or names."""
    leaks = benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of near-equal length."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, cached_words=CACHED_WORDS, text_bytes=TEXT_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
