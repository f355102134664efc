"""Operators on whole documents, against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from cofriends.llm import ngram_trie
from cofriends.llm.decontaminate import benchmark_leaks, split_item_windows
from cofriends.llm.near_copies import near_copy_groups
from cofriends.llm.ngram_trie import score_texts
from cofriends.llm.repeats import remove_repeats
from cofriends.llm.toxicity import clause_score, learn_toxicity, score_toxicity
from corpus_pipeline import drop_toxic
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, words: int) -> list[str]:
    picked = random.Random(seed)
    return [f"w{picked.randrange(5000)}" for _ in range(words)]


def without_repeats(rows, window=20):
    """Walk over all documents in order and mark windows that were met before."""
    met, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = WORD.findall(text or "")
        covered = [False] * len(words)
        for i in range(len(words) - window + 1):
            part = tuple(words[i : i + window])
            if part in met:
                covered[i : i + window] = [True] * window
            met.add(part)
        out.append((key, len(words), sum(covered), " ".join(w for w, c in zip(words, covered, strict=True) if not c)))
    return out


def test_repeats_match_a_walk_over_all_windows(make_docs):
    shared, loop = invented(1, 60), ["a", "b", "c"] * 30
    rows = [
        (5, " ".join(invented(2, 30) + shared + invented(3, 10))),
        (2, " ".join(invented(4, 15) + shared[5:50])),
        (3, "\n".join(shared)),
        (9, " ".join(loop)),
        (7, " ".join(loop[:40])),
        (11, None),
        (12, ""),
        (None, " ".join(shared[:25])),
        (13, " ".join(invented(5, 19))),
    ]
    got = {tuple(r) for r in remove_repeats(make_docs(rows)).collect()}
    assert got == set(without_repeats(rows))


def test_repeats_of_an_empty_table(make_docs):
    assert remove_repeats(make_docs([])).count() == 0


def test_near_copies_join_variants_of_one_original(make_docs):
    base = invented(7, 300)
    rows = [(10 + i, " ".join(base[: 20 * i] + [f"new{i}"] + base[20 * i + 1 :])) for i in range(12)]
    rows += [(3, " ".join(base).upper()), (4, " ".join(invented(8, 300))), (5, ""), (6, None), (7, "two words"), (8, "TWO  words"), (None, "two words")]
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_copy_groups(make_docs(rows)).collect()}
    assert all(got[10 + i] == (3, False) for i in range(12))
    assert got[3] == (3, True) and got[4] == (4, True) and got[5] == (5, True) and got[6] == (6, True)
    assert got[7] == (7, True) and got[8] == (7, False) and got[None] == (None, True)


def test_near_copies_need_the_stated_similarity(make_docs):
    base = invented(9, 104)
    # One changed word in the middle removes five of 100 shingles: 95 shared of 105.
    rows = [(1, " ".join(base)), (2, " ".join([*base[:50], "other", *base[51:]]))]
    assert near_copy_groups(make_docs(rows), least_percent=90).where("kept").count() == 1
    assert near_copy_groups(make_docs(rows), least_percent=91).where("kept").count() == 2


def test_near_copies_join_variants_without_their_original(make_docs):
    picked, base, rows = random.Random(11), invented(10, 300), []
    for i in range(1000):
        words = list(base)
        for at in picked.sample(range(300), 3):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(w[j : j + 5]) for j in range(296)} for w in (text.split() for _, text in rows)]
    places = {run: at for at, run in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(places)), np.float32)
    for i, runs in enumerate(sets):
        held[i, [places[run] for run in runs]] = 1
    shared, sizes = held @ held.T, held.sum(axis=1)
    linked = 100 * shared >= 85 * (sizes[:, None] + sizes - shared)
    group = np.arange(len(sets))
    while (least := np.where(linked, group, len(sets)).min(axis=1)).tolist() != group.tolist():
        group = least
    got = {r["doc_id"]: r["component_id"] for r in near_copy_groups(make_docs(rows)).collect()}
    assert got == dict(enumerate(group.tolist()))


# The question below is made up for this test.
QUESTION = "A train leaves Boston at 40 km per hour and meets Alice after 3 hours, how far is Alice from Boston now?"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (QUESTION, True),
        ("Well then. " + QUESTION.replace("40", "55").replace("Boston", "Paris").replace("Alice", "Bob") + " End.", True),
        # Fourteen words in a row are unchanged here, and at most eight in the next text.
        (QUESTION.replace("Boston now", "Rome now").replace("40", "55"), True),
        (QUESTION.replace("Boston now", "Rome now").replace("40", "55").replace("meets Alice", "meets Bob"), False),
        (" ".join(QUESTION.split()[:6]), False),
        ("", False),
        (None, False),
    ],
)
def test_leaks_follow_changed_numbers_and_names(spark, make_docs, text, found):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "hi"), (None, QUESTION)], "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(make_docs([(8, text), (None, QUESTION)]), items).collect()]
    assert got == ([(8, 1)] if found else [])


@pytest.mark.parametrize(
    "item",
    ["Order the numbers 14 62 35 87 90 23 41 58 from least to greatest", "Add 3 4 5 6 7", "Did Anna Bert Carl Dora Emil Fred meet?"],
)
def test_exact_copies_rich_in_numbers_or_names_are_leaks(spark, make_docs, item):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    size = len(item.split())
    got = benchmark_leaks(make_docs([(1, item), (2, f"so 7 {item} and more"), (3, "Order the numbers 1 2 3 4 5 6")]), items)
    assert sorted(map(tuple, got.collect())) == [(1, 1, size, size, 0), (2, 1, size, size, 0)]


def test_clause_scores_depend_on_the_words_around_a_find():
    terms = {"fool": 4.0}
    alone = clause_score(["what", "a", "fool"], terms)
    assert clause_score(["you", "fool"], terms) > alone > clause_score(["not", "a", "fool"], terms) > 0
    assert clause_score(["quoted", "a", "fool"], terms) < alone
    assert clause_score(["kill", "time"], terms) == 0 < clause_score(["kill", "you"], terms)


def test_toxicity_is_learned_from_labels(spark, make_docs):
    rows = [(i, " ".join(invented(i, 40) + (["dolt", "you"] * 2 if i % 4 == 0 else []))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (1000, None)], "doc_id long, toxic int")
    docs = make_docs([*rows, (500, None), (501, "")])
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, learn_toxicity(docs.select("doc_id", "text"), labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(160, 200))
    assert scores[500] == scores[501] < 0.5


def test_rare_toxic_labels_are_learned_from_a_bounded_sample(spark, make_docs):
    rows = [(i, " ".join(invented(i, 40) + (["dolt", "you"] * 2 if i % 50 == 0 else []))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i in range(600)], "doc_id long, toxic int")
    docs = make_docs(rows)
    model = learn_toxicity(docs.select("doc_id", "text"), labels, most_rows=20)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 50 == 0) for i in range(600))


@pytest.mark.parametrize("labelled", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_labels_of_one_kind_drop_no_document(spark, make_docs, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, make_docs([(1, "some words"), (2, "other words"), (3, None)]), str(tmp_path)).count() == 3


def test_text_probabilities_follow_the_formula(make_docs):
    import math
    from collections import Counter

    rows = [(i, " ".join(invented(i % 6, 12))) for i in range(12)] + [(20, None), (21, "Unknown WORDS")]
    held = {i for i, _ in rows if i % 5 == 1}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if i not in held for p in zip([0, *ws[:-1]], ws, strict=True))
    total = sum(counts.values())
    contexts = counts | {0: len(rows) - len(held)}

    def share(word):
        return (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))

    def follows(before, word):
        weight = max(4.0, 0.5 * contexts.get(before, 0))
        return (pairs[before, word] + weight * share(word)) / (contexts.get(before, 0) + weight)

    for r in score_texts(make_docs(rows), F.col("doc_id") % 5 == 1).collect():
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(words), total)
        assert r["n_known"] == sum(w in counts for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10(share(w)) for w in words))
        expected = sum(math.log10(follows(b, w)) for b, w in zip([0, *words[:-1]], words, strict=True))
        assert r["score"] == pytest.approx(expected, abs=2e-3 * len(words))


def test_ends_of_texts_are_known_however_rare(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_trie, "FREQUENT_WORDS", 2)
    rows = [(1, "a a a b b b c c"), (2, None)]
    got = {r["doc_id"]: r for r in score_texts(make_docs(rows), F.col("doc_id") == 2).collect()}
    assert (got[1]["n_known"], got[2]["n_known"]) == (9, 1)
    assert got[2]["base_score"] == pytest.approx(np.log10(1.5 / (9 + 0.5 * 5)))


def test_common_phrases_pair_no_document_with_an_item(spark, make_docs):
    phrase = "which of the following is most likely"
    rows = [(i, " ".join([*invented(i, 12), phrase, *invented(900 + i, 12)])) for i in range(60)]
    texts = [" ".join([phrase, *invented(2000 + i, 9)]) for i in range(20)] + [phrase]
    found = spark.createDataFrame([(w,) for _, text in rows for w in windows_of(text)], "window long")
    placed = [(i, place, w) for i, text in enumerate(texts) for place, w in enumerate(windows_of(text))]
    items = spark.createDataFrame(placed, "item_id long, item_place long, window long")
    needed = spark.createDataFrame([(i, min(13, -(-len(text.split()) * 4 // 5))) for i, text in enumerate(texts)], "item_id long, needed long")
    able = split_item_windows(items, found, needed).where("not common").join(found, "window").collect()
    # Only the item that is nothing but the phrase needs its windows to find a document.
    assert {r["item_id"] for r in able} == {20}

    docs = [*rows, (100, f"so {texts[4]} then"), (101, texts[7][len("which of ") :])]
    leaks = benchmark_leaks(make_docs(docs), spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(100, 4), (101, 7)} | {(i, 20) for i in [*range(60), 100]}


def windows_of(text, width=5):
    words = text.split()
    return [zlib.crc32(" ".join(words[i : i + width]).encode()) for i in range(len(words) - width + 1)]


def test_a_part_of_the_trie_is_built_in_little_memory():
    rng, size = np.random.default_rng(1), 400_000
    words, contexts = (rng.integers(3, 400, size).astype(np.uint64) for _ in range(2))
    table = ngram_trie.Frequent(np.array([1, 2], np.uint64), np.array([1, 1]), np.array([1]), np.array([1]))
    tracemalloc.start()
    trie = ngram_trie.Shard(table, words, contexts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * size
    pairs, counts = np.unique(np.stack([words, contexts]), axis=1, return_counts=True)
    assert trie.pairs.size == len(counts) and (trie.pair_counts == counts).all()
