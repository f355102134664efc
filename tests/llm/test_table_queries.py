"""The corpus jobs on small written tables, against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cofriends.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int) -> str:
    picked = random.Random(seed)
    return " ".join(f"w{picked.randrange(5000)}" for _ in range(words))


def write_documents(spark, folder, texts):
    rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")


def judged(url):
    """Host, path, and the longest rule that fits with its verdict."""
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_url_verdicts_follow_the_longest_rule(spark, tmp_path):
    hosts = ["example.net", "A.Example.NET", "badexample.net", "net", "example.com", "x.example.com", "org", "a.org", "internet", ""]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en", "/de/a?b=/c", "/fr/#x", "?q", "#/en/")]
    urls += [None, "", "example.net/en/", "a://b://example.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = judged(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        assert got[i]["verdict"] == verdict if rule else got[i]["verdict"] in ("allow", "block")


def test_best_vector_matches_equal_a_full_comparison(spark, tmp_path):
    chance = random.Random(3)
    rows = [(i, [chance.choice([-0.5, 0.01, 0.26, 0.99, chance.uniform(-1, 1)]) for _ in range(8)]) for i in range(90)]
    rows += [(100, None), (120, [float("nan")] * 8), (140, [float("inf")] * 8), (160, [None] * 8), (180, rows[7][1]), (181, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {r[0]: [math.floor(64 * x) for x in r[1]] for r in table.collect() if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    got = queries.best_vector_matches(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_log_probabilities_learn_from_the_right_documents(spark, tmp_path):
    texts = {i: " ".join(invented(i, 30).split()[: i % 31]).replace("w1", "W1") for i in range(60)} | {60: None, 61: "new\u00a0word \x0b End"}
    write_documents(spark, tmp_path, texts)
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in queries.document_log_probabilities(spark, str(tmp_path)).collect()}
    assert got.keys() == texts.keys()
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held[i], len(words), sum(w in counts for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_the_pipeline_drops_what_each_stage_finds_and_keeps_the_rest(spark, tmp_path, tokenizers):
    clean = {i: invented(i, 120) for i in range(40)}
    rude = {i: f"{invented(i, 60)} you dolt {invented(-i, 5)} that dolt was here" for i in range(100, 130)}
    item = "the tall keeper carried seven lamps across a frozen harbour while every gull watched him from broken masts"
    near = clean[1].split()
    near[60] = "other"
    passage = " ".join(clean[2].split()[20:80])
    texts = clean | rude | {200: " ".join(near), 201: f"{invented(201, 40)} {item} {invented(202, 40)}", 203: f"{invented(203, 150)} {passage}"}
    write_documents(spark, tmp_path, texts)
    labels = [(i, int(i >= 100)) for i in [*range(40), *range(100, 125)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == {*clean, 203}
    size = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    whole = queries.packed_pieces(spark, str(tmp_path)).collect()
    before = {r["doc_id"]: r["doc_tokens"] for r in whole}
    assert size[203] < before[203] and all(size[i] == before[i] for i in clean)
    assert all(sum(r["length"] for r in whole if r["doc_id"] == i) == before[i] for i in texts)
