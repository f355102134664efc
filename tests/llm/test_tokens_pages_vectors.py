"""Token files, packing, page texts, address rules and vector search on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cofriends.llm.html_text import extract_text, main_text
from cofriends.llm.packing import pack_documents, pack_sizes
from cofriends.llm.shared import new_shared_folder
from cofriends.llm.token_files import pack_planes, read_token_files, unpack_planes, write_token_files
from cofriends.llm.token_ids import TokenIds
from cofriends.llm.top_scores import top_scores
from cofriends.llm.url_filter import UrlRule, filter_urls

TEXTS = [
    "Plain words, with marks. And 12,5 %!", "two  spaces\n\n\nand lines", " leading", "trailing ", "a \n b\tc", "<|endoftext|> as text",
    "É́tude   no-break", "0 00 10", "", None, "\n", "x\r\ny", "Α Σ ΑΣ.",
]


@pytest.mark.parametrize(("name", "drops_space"), [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)])
def test_word_by_word_ids_equal_those_of_whole_texts(tokenizers, name, drops_space):
    path = os.path.join(tokenizers, name)
    whole = Tokenizer.from_file(path)
    ids, starts = TokenIds(path, drops_space).encode(pa.array(TEXTS, pa.string()))
    for i, text in enumerate(TEXTS):
        assert ids[starts[i] : starts[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bit_planes", [False, True])
@pytest.mark.parametrize("count", [0, 1, 7, 64, 65, 1000])
def test_planes_round_trip(bit_planes, count):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint32)
    assert unpack_planes(count, *pack_planes(ids, 64, bit_planes), 64, bit_planes).tolist() == ids.tolist()


def test_token_files_round_trip_in_order(spark, make_docs, tokenizers):
    path, file = new_shared_folder(spark, "test"), os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    write_token_files(make_docs(rows), path, file, end_id=2, block_ids=8)
    encoder, start = TokenIds(file), 0
    got = sorted(read_token_files(spark, path).collect())
    for row, (key, text) in zip(got, sorted(rows), strict=True):
        expected = [*(encoder.whole(text).tolist() if text else []), 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (key, start, expected)
        start += len(expected)


def test_packed_windows_are_full_and_within_capacity():
    sizes = np.random.default_rng(1).integers(1, 40, 400).tolist()
    windows = pack_sizes(sizes, 100)
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 100
    assert len(windows) <= 1.03 * sum(sizes) / 100 + 1
    assert len(pack_sizes([60, 60, 60], 100)) == 3


def test_packing_keeps_every_token_once(make_docs, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [*enumerate(TEXTS), (50, "word " * 100)]
    pieces = pack_documents(make_docs(rows), file, end_id=2, sequence_tokens=16).collect()
    encoder = TokenIds(file, drops_space=True)
    for key, text in rows:
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == key)
        assert np.frombuffer(b"".join(i for _, i in own), "<u4").tolist() == [*(encoder.whole(text).tolist() if text else []), 2]
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["ids"]) // 4
        assert at <= 16


def test_packing_a_few_bytes_at_a_time_gives_the_same_pieces(make_docs, tokenizers):
    file = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [*enumerate(TEXTS), (50, "word " * 100)]

    def found(**options):
        pieces = pack_documents(make_docs(rows), file, end_id=2, sequence_tokens=16, **options).collect()
        return sorted((p["doc_id"], p["start"], p["ids"]) for p in pieces)

    assert found(text_bytes=10) == found()


# The pages below are made up for this test.
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One &amp; <b>two</b><br>three<p>Four</article><footer>f</footer>", "Title\nOne & two three\nFour"),
        ('<div class="ad">Buy now, cheap, today!</div><div id=main><p>Some text, with commas, here.</p></div><aside>x</aside>', "Some text, with commas, here."),
        ('<article><p>Text</p><div class="comments"><p>First!</p></div><script>var a="</p>";</script></article>', "Text"),
        ("<article><p>Cut off in the midd", "Cut off in the midd"),
        ("<div><article><p>First part, long.</p></article><article><p>Second part, long.</p></article></div>", "First part, long.\nSecond part, long."),
        ("<div><div><p>First part, long.</p></div><div><p>Second part, long.</p></div></div>", "First part, long.\nSecond part, long."),
        ("<article><section><p>" + "One, two, " * 9 + "three.</p></section><section><p>End</p></section></article>", "One, two, " * 9 + "three.\nEnd"),
        ("<div><article><p>Teaser</p></article></div><div><p>" + "One, two, " * 9 + "three.</p></div>", "One, two, " * 9 + "three."),
        ("no markup", "no markup"),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>", "t"), (1, "u", "<p>é</p>", "t"), (None, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted(tuple(r) for r in extract_text(pages).where("page_id = 1").collect()) == [(1, "u", "é", 1)] * 2
    assert extract_text(pages).where("page_id is null").first()["n_chars"] == 0


def test_longest_rule_wins(spark):
    rules = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/")]
    cases = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"),
        "HTTP://WWW.Example.NET/en?x": ("net/", "block"),
        "http://example.com/de/": ("example.com/de/", "block"),
        "http://badexample.com/de/": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = [(r["rule"], r["verdict"]) for r in filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got == list(cases.values())


def test_top_scores_equal_a_full_comparison(spark):
    values = np.random.default_rng(5).integers(-9, 9, (300, 8))
    values[10:20] = values[0]
    rows = [(int(i), v.tolist()) for i, v in enumerate(values)]
    odd = [(None, [1] * 8), (900, None)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = top_scores(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = values @ values[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
