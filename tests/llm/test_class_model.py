"""Scores of the class-based model against plain counts, and on words that only their neighbours tell apart."""

import collections
import math
import random
import re
import zlib

import pytest

from kitchenledger.llm import class_model
from kitchenledger.llm.jobs import ready

END = None


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [END]


def nouns(seed, size, kinds=1500):
    """A made-up language of two articles, each with nouns of its own that look like those of the other."""
    draw = random.Random(seed)
    return " ".join(f"{('der', 'die')[kind]} n{draw.randrange(kinds) * 2 + kind}um" for kind in draw.choices((0, 1), k=size))


@pytest.mark.parametrize("known", [1_000_000, 20])
def test_base_scores(spark, known):
    ready(spark)
    texts = {1: "The cat THE hat", 2: None, 3: "", 4: " \n\t", 5: "é É the\x0bcat new", 6: "the cat the hat", 7: "w " * 3000,
             8: "a\xa0b the", 9: "\x1c the"}
    learnt = {i: i not in (5, 9) for i in texts}
    seen = collections.Counter(t for i, text in texts.items() if learnt[i] for t in tokens(text))
    docs = spark.createDataFrame([(i, t, learnt[i]) for i, t in texts.items()], "doc_id long, text string, learnt boolean")
    found = class_model.score_documents(docs.repartition(3), "learnt", known).collect()
    assert len(found) == len(texts)
    for r in found:
        own, n = tokens(texts[r.doc_id]), sum(seen.values())
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (n + len(seen) + 1)) for t in own))


def test_looking_words_up_or_joining_them_scores_alike(spark):
    ready(spark)
    docs = spark.createDataFrame([(i, nouns(i, 200, 200), i % 5 > 0) for i in range(60)], "doc_id long, text string, learnt boolean")
    in_place, joined = ({r.doc_id: r.score for r in class_model.score_documents(docs, "learnt", known).collect()} for known in (10**6, 1))
    assert in_place == pytest.approx(joined)


def test_chances_after_a_text_begins_sum_to_one(spark):
    ready(spark)
    words = [f"{w}{i}" for i in range(30) for w in ("red", "dog")]
    taught = [(i, " ".join(random.Random(i).choices(words, k=30)), True) for i in range(40)]
    asked = [(1000 + i, w, False) for i, w in enumerate(words)]
    docs = spark.createDataFrame([*taught, *asked, (5000, "", False)], "doc_id long, text string, learnt boolean")
    found = {r.doc_id: r.score for r in class_model.score_documents(docs, "learnt").collect()}
    # The chance of one word and then the end, over all known words, stays below that of any first word: 1.
    assert 0 < sum(10 ** found[i] for i, _, _ in asked) + 10 ** found[5000] < 1


def test_words_beyond_the_most_frequent_get_classes(spark):
    ready(spark)
    docs = spark.createDataFrame([(i, nouns(i, 300)) for i in range(200)], "doc_id long, text string")
    rows = class_model.held_out_scores(docs).where("held_out").collect()
    assert {r.doc_id for r in rows} == {i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2}
    # After a noun comes one of two articles (a gain of 2), after an article one of half the nouns (a gain of 4).
    gained = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gained > 0.9 * (math.log10(2) + math.log10(4)) / 2
