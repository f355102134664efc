"""Grouping spelling variants: rare words that differ from a frequent one by a single letter.

One inserted, deleted or replaced letter changes at most two places of a word's letter
counts. The alphabet is dealt out to several parts, and a word has one signature for each way
to leave out two of them: the letters of all other parts. Two words that close agree in
the signature that leaves out what differs, whatever it is. Words that share a signature are
joined and compared exactly.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofriends.llm.shared import written

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters from frequent to rare, dealt out in turn so that all parts weigh about the same. The last part has all other characters.
FREQUENT = "etaoinsrhldcumfpgwybvkxjqzéóèêüäöíñçß"
PARTS, DIFFERING = 8, 2


def letter_runs(docs: DataFrame, least_length: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters, A-Z in lower case: ``doc_id, word``. Runs under ``least_length`` letters are left out."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def signatures(word: Column) -> Column:
    """One number for each pair of left-out parts, from the sorted letters of the others."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    dealt = [FREQUENT[i :: PARTS - 1] for i in range(PARTS - 1)]
    known = F.regexp_replace(letters, f"[^{FREQUENT}]", "")
    found = []
    for out in combinations(range(PARTS), DIFFERING):
        rest = known if PARTS - 1 in out else letters
        found.append(F.xxhash64(F.lit(out[0] * PARTS + out[1]), F.translate(rest, "".join(dealt[i] for i in out if i < PARTS - 1), "")))
    return F.array(*found)


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of ``words`` that differ by one inserted, deleted or replaced character, each in both directions: ``word, near, near_n``."""
    half = least_length // 2
    rows = words.select(
        F.explode(signatures(F.col("word"))).alias("signature"),
        "word",
        "n",
        # One change leaves the first half of a word or its last half as it was.
        F.hash(F.substring("word", 1, half)).alias("head"),
        F.hash(F.expr(f"right(word, {half})")).alias("tail"),
    )
    # Spark sizes the rows before they are multiplied, and would broadcast them.
    x, y = rows.alias("x"), rows.hint("merge").alias("y")
    close = F.expr("x.signature = y.signature and (x.head = y.head or x.tail = y.tail) and x.word < y.word and levenshtein(x.word, y.word, 1) = 1")
    pairs = x.join(y, close).select(F.col("x.word").alias("a"), F.col("x.n").alias("a_n"), F.col("y.word").alias("b"), F.col("y.n").alias("b_n")).distinct()
    both = F.explode(F.expr("array(struct(a as word, b as near, b_n as near_n), struct(b as word, a as near, a_n as near_n))"))
    return pairs.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: ``word, root``. Each pass doubles how far a word has been followed."""
    chain = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = written(chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if chain.where("moved").isEmpty():
            return chain.drop("moved")
        chain = chain.drop("moved")


def spelling_groups(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The usual form of every word of at least ``least_length`` characters that occurs ``least_count`` times.

    ``words`` has one row for each occurrence, in column ``word``; nulls are ignored. Words that
    differ by exactly one inserted, deleted or replaced character are near. A word's form is its
    most frequent near word (the first in code-point order, if several are), provided that it
    is at least ``times`` (two or more) times as frequent. Returns ``word, form, root`` (the last
    form when forms are followed, or the word itself), ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = written(counted.select("word", "n"), "words")
    best = near_words(counted, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.minus") >= times * F.col("n")
    forms = written(
        counted.join(best, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.minus")).alias("form_n")
        ),
        "usual-forms",
    )
    return forms.join(last_forms(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
