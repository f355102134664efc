"""Named queries: each operator over its whole table, with the columns a user inspects.

Every function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofriends.llm.decontaminate import benchmark_leaks
from cofriends.llm.html_text import extract_text
from cofriends.llm.ngram_trie import score_texts
from cofriends.llm.packing import pack_documents
from cofriends.llm.shared import new_shared_folder
from cofriends.llm.near_copies import near_copy_groups
from cofriends.llm.near_vectors import near_vector_groups
from cofriends.llm.repeats import remove_repeats
from cofriends.llm.token_files import read_token_files, write_token_files
from cofriends.llm.top_scores import top_scores
from cofriends.llm.toxicity import learn_toxicity, score_toxicity
from cofriends.llm.url_filter import UrlRule, filter_urls
from cofriends.sources import read_table

URL_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_vectors(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``vec_id``, the columns to keep, and ``vector``: each number times ``scale``, rounded down. Rows with a null or non-finite number go."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(finite).select("vec_id", *keep, whole.alias("vector"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the allow and block list on every page's address."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and check every document as read back."""
    path = new_shared_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus packed into sequences of 4096 tokens, one row for each piece of a document."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)
    return packed.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def best_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others, by integer inner product."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), 64)
    return top_scores(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that stand earlier in the corpus."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), least_percent=85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs.select("doc_id", "text"), labels.where(~held_out).select("doc_id", "toxic"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of every vector, by a cosine of 0.95 or more."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"), least_cosine=0.95)
