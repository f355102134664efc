"""Near vectors, hard negatives and spelling variants, against brute force on small made-up tables with odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cofriends.llm import hard_negatives as hard
from cofriends.llm import near_vectors
from cofriends.llm.hard_negatives import hard_negatives
from cofriends.llm.html_text import main_text
from cofriends.llm.lattice import nearest_points
from cofriends.llm.near_copies import least_difference, parities
from cofriends.llm.near_vectors import near_vector_groups
from cofriends.llm.spelling import letter_runs, spelling_groups
from cofriends.llm.split_tree import SplitTree

VECTORS = "vec_id long, embedding array<double>, id string, cell int"
ROWS = "id long, label int, v array<long>, part string"


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(300, 8)) * 2
    found = nearest_points(x)
    whole = np.rint(found * 2)
    assert (whole % 2 == whole[:, :1] % 2).all() and (found.sum(axis=1) % 2 == 0).all()
    # No point of the lattice is farther than 1 from its nearest one.
    assert ((x - found) ** 2).sum(axis=1).max() <= 1 + 1e-9


def test_near_vectors_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CROWDED", 8)
    drawn = np.random.default_rng(2)
    centres = drawn.normal(size=(6, 64))
    vectors = [c + drawn.normal(size=64) * s for c in centres for s in [0.08] * 12 + [0.2] * 3] + list(drawn.normal(size=(60, 64)))
    vectors += [vectors[0] * 3, vectors[0]]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None, 1.0], [1.0, float("inf")], [2.0, 0.0], [1.0, 0.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), "x", 1), rows[5]]
    got = {r[0]: tuple(r)[1:] for r in near_vector_groups(spark.createDataFrame(rows, VECTORS)).collect()}
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = units @ units.T >= 0.95
    group = np.arange(len(units))
    for _ in units:
        group = np.where(linked, group, len(units)).min(axis=1)
    expected = {i: (int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(units))}
    expected |= {1000 + i: (0, 1000 + i, True) for i in range(6)} | {1006: (1, 1006, True), 1007: (1, 1006, False), None: (0, None, True)}
    assert got == expected


def test_near_vectors_of_an_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("low, high", [(-5000, -100), (0, 300), (2000, 90000), (90001, 10**6)])
def test_split_tree_reaches_every_leaf_that_holds_a_match(low, high):
    drawn = np.random.default_rng(3)
    x = np.rint(np.concatenate([drawn.normal(c, 3, (80, 6)) for c in (-100, 0, 40, 120)]))
    tree = SplitTree(x[::7])
    leaf = tree.add(x)
    reached = tree.reached(x, np.full(len(x), low), np.full(len(x), high))
    scores = x @ x.T
    for query, row in np.argwhere((scores >= low) & (scores <= high)):
        assert reached[query, leaf[row]]
    assert not reached.all()


def test_hard_negatives_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_ROWS", 16)
    drawn = np.random.default_rng(4)
    table = [(i, int(drawn.integers(3)), drawn.integers(-9, 10, 5).tolist(), "x") for i in range(150)]
    table += [(200 + i, i % 3, [5, 5, 5, 5, 5], "x") for i in range(40)] + [(300, 7, [5, 5, 5, 5, 5], "x")]
    odd = [(400, None, [1], "x"), (401, 1, None, "x"), (None, 1, [1], "x"), (402, 1, [9, None, 9], "x")]
    rows = spark.createDataFrame(table + odd, ROWS)
    got = sorted(map(tuple, hard_negatives(rows, rows.where("id % 10 = 0"), positives=3, negatives=4).collect()))
    known = [(i, n, np.array([*v, 0, 0][:5])) for i, n, v, _ in [*table, (402, 1, [9, 0, 9], "x")]]
    expected = []
    for a, label, v in known:
        if a % 10 == 0:
            ranked = sorted((-int(v @ w), i, other) for i, other, w in known if i != a)
            for top, p, _ in [r for r in ranked if r[2] == label][:3]:
                fits = [(s, i) for s, i, other in ranked if other != label and -80 * top <= -100 * s <= -100 * top][:4]
                expected += [(a, p, rank + 1, i, -top, -s) for rank, (s, i) in enumerate(fits)]
    assert got == sorted(expected)


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives(empty, empty).count() == 0


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_match_all_pairs(make_docs):
    counts = Counter({"received": 250, "recieved": 9, "receivd": 40, "recevd": 7, "receivex": 40, "réceived": 6, "receives": 250})
    counts |= {"aaaaaa": 60, "aaaaaaa": 12, "aaaaab": 5, "ÿÿÿÿÿÿ": 5, "ÿÿÿÿÿÉ": 30, "short": 99, "seldom": 4}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    found = spelling_groups(letter_runs(make_docs([(1, text.replace("receives", "RECEIVES")), (2, None), (3, ""), (None, "1 2")])))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_change(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    assert {tuple(r) for r in found.collect()} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert root("recevd") == "received"


def test_bit_tables_never_overstate_a_difference():
    drawn = np.random.default_rng(5)
    for size, other, shared in [(10, 12, 8), (100, 700, 90), (3000, 3000, 2800), (1, 1, 0), (64, 65, 64)]:
        values = drawn.integers(0, 1 << 63, size + other, dtype=np.uint64)
        a, b = values[:size], values[size - shared : size - shared + other]
        assert least_difference(parities(a), parities(b)) <= size + other - 2 * shared


def test_names_of_containers_and_headings_do_not_cost_an_article_its_text():
    body = "<p>A long sentence, with commas, that says something and goes on for a while.</p>" * 4
    side = "<div class=sidebar><p>More.</p></div>"
    assert main_text(f'<body><div class="content with-sidebar">{body}{side}</div></body>').count("\n") == 3
    sections = '<h2 id="search">Search</h2><h2 id="related-work">Related</h2><section id="navigation"><p>Stars.</p></section><section id="comments"><p>First!</p></section>'
    assert main_text(f"<article>{body}{sections}</article>").split("\n")[4:] == ["Search", "Related", "Stars."]
