"""Repeated lines, spelling variants and clusters of vectors against plain versions on small made-up rows."""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from kitchenledger.llm import centroids, repeated_lines, spelling
from kitchenledger.llm.jobs import ready

NOTICE = "All rights reserved by the makers"


@pytest.fixture(scope="module")
def texts(spark):
    ready(spark)
    draw = random.Random(4)
    lines = [NOTICE, f" {NOTICE.upper()}\t", "short line", "a line of twenty chars", "x" * 30, "", "Ein länger Satz über 漢字 hier"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 9)) + [f"line number {i} stands alone"])) for i in range(40)]
    return rows + [(40, None), (41, ""), (42, "\n\n"), (43, NOTICE + "\n" + "y" * 25 + "\n" + "\n".join(map(str, range(3000)))),
                   (3, rows[3][1]), (4, NOTICE), (None, NOTICE + "\nno id"), (None, "z" * 25), (44, "z" * 25), (45, "z" * 25)]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize("batches", [1, 6])
def test_lines_that_repeat_are_dropped(spark, texts, batches):
    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    want = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [l for l in lines if len(key(l)) < 20 or len(holders[key(l)]) < 3 or max(holders[key(l)]) == (-1 if i is None else i)]
        want.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept), "own"))
    docs = spark.createDataFrame([(*row, "own", 7) for row in texts], "doc_id long, text string, last string, N_LINES int").repartition(3)
    found = repeated_lines.drop_repeated_lines(docs, batches=batches, fanout=2)
    assert found.columns == ["doc_id", "text", "last", "n_lines", "n_dropped", "kept_text"]
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept_text, r.last) for r in found.collect()) == sorted(want)


def test_no_documents_have_no_lines(spark, texts):
    assert repeated_lines.line_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, None)], "doc_id long, text string")
    assert [r[1:3] for r in repeated_lines.line_report(nothing).collect()] == [(1, 0), (1, 0)]


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a):
        row = [i + 1, *itertools.accumulate(range(len(b)), lambda left, j: min(left + 1, row[j + 1] + 1, row[j] + (x != b[j])), initial=i + 1)][1:]
    return row[-1]


def test_edit_distance_of_the_plain_version():
    assert [edits(*pair) for pair in (("abc", "abc"), ("abc", "abd"), ("abc", "ac"), ("abc", "xabcd"), ("kitten", "sitting"))] == [0, 1, 1, 2, 3]


def test_variants_equal_a_plain_version(spark, texts):
    draw, words = random.Random(8), collections.Counter()
    for base in ("aabbccdd", "überzeugt", "weather", "aaaaaaa", "planetary", "ÿÿÿÿÿÿ", "z" * 400):
        words[base] += draw.choice([300, 60, 7])
        for _ in range(25):
            at, letter = draw.randrange(len(base)), draw.choice("abdÉzr")
            words[draw.choice([base[:at] + base[at + 1:], base[:at] + letter + base[at + 1:], base[:at] + letter + base[at:]])] += draw.choice([1, 5, 12, 70])
    lowered = collections.Counter()
    for word, n in words.items():
        lowered[key(word)] += n
    known = {w: n for w, n in lowered.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if abs(len(v) - len(w)) < 2 and edits(v, w) == 1] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=w)
        form[w] = best if known[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    rows = [(i, f" {word.upper() if i % 2 and word.isascii() else word}, 12" * n) for i, (word, n) in enumerate(words.items())]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "word long, text string").repartition(3)
    found = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert any(form.values()) and spelling.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_last(spark, texts):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, form string")
    assert {r.root for r in spelling.roots(chain, 9).collect()} == {"w9"}


def test_sorted_lists_find_the_nearest():
    draw = np.random.default_rng(3)
    for k, dims, spread in ((1, 4, 5), (7, 3, 2), (16, 64, 40), (40, 2, 9)):
        middle, vectors = draw.integers(-spread, spread, (k, dims)), draw.integers(-spread, spread, (3000, dims))
        distance = ((vectors[:, None] - middle) ** 2).sum(2)
        nearest, least = centroids.SortedLists(middle).nearest(vectors)
        assert (nearest == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_clusters_equal_a_plain_version(spark, texts):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-1, 0, 2]) + draw.random() / 3 for _ in range(4)]) for i in range(300)]
    rows += rows[:40]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] + [0.0] * 3)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    whole = [(hashlib.sha256(f"1:{i}".encode()).hexdigest(), [math.floor(64 * x) for x in v], i) for i, v in rows]
    middle, vectors = [v for _, v, _ in sorted(whole)[:5]], [v for _, v, _ in whole]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(2):
        groups = [[v for v in vectors if nearest(v)[1] == k] for k in range(5)]
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, middle)]
    found = centroids.cluster_vectors(given, k=5, rounds=2, size=4).collect()
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found) == sorted((i, *nearest(v)) for _, v, i in whole)
    assert {r.inertia for r in found} == {sum(nearest(v)[0] for v in vectors)}
    assert {(r.cluster, r.centroid_sha256) for r in found} == {
        (k, hashlib.sha256(",".join(map(str, middle[k])).encode()).hexdigest()) for k in {nearest(v)[1] for v in vectors}}


def test_few_or_extreme_vectors(spark, texts):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), size=2).count() == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0]), (None, [0.0, 0.0])], schema)
    assert {r.distance for r in centroids.cluster_vectors(huge, size=2).collect()} == {0}
