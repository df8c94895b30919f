"""Perplexities under the model of trusted text against a plain version of modified Kneser-Ney smoothing."""

import collections
import math
import random

import pytest

from kitchenledger.llm import quality_model
from kitchenledger.llm.jobs import ready

WORDS = "the cat sat on a mat while seven small birds sang old songs near that cold river every night".split()


def text(seed, size):
    draw = random.Random(seed)
    return " ".join(WORDS[min(int(draw.expovariate(0.25)), len(WORDS) - 1)] for _ in range(size))


def trigrams(given):
    words = ["<begin>", "<begin>", *(given or "").split(), "<end>"]
    return list(zip(words, words[1:], words[2:]))


def plain_chance(texts):
    """The chance of the last word of a trigram; shorter n-grams count the distinct words before them."""
    levels = [collections.Counter(g for given in texts for g in trigrams(given))]
    for _ in range(2):
        levels.append(collections.Counter(g[1:] for g in levels[-1]))

    def discount(counts, n):
        with_count = collections.Counter(counts.values())
        k = min(n, 3)
        y = with_count[1] / (with_count[1] + 2 * with_count[2])
        return min(k, max(0.1, k - (k + 1) * y * with_count[k + 1] / with_count[k])) if with_count[k] else 0.5

    def chance(gram):
        if not gram:
            return 1 / (len(levels[2]) + 1)
        counts = levels[3 - len(gram)]
        followers = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not followers:
            return chance(gram[1:])
        n, left = counts[gram], sum(discount(counts, n) for n in followers)
        return ((n - discount(counts, n) if n else 0) + left * chance(gram[1:])) / sum(followers)

    return chance


def test_perplexities(spark):
    ready(spark)
    taught = [text(i, 12) for i in range(25)] + [None, ""]
    asked = {1: text(99, 20), 2: None, 3: "", 4: "unheard words", 5: "the cat unheard the cat", 6: taught[0], 7: taught[0]}
    model = quality_model.train(spark.createDataFrame([(t,) for t in taught], "text string"))
    docs = spark.createDataFrame(list(asked.items()), "doc_id long, text string")
    found = {r.doc_id: r.log_perplexity for r in quality_model.perplexities(docs, model, ["doc_id"]).collect()}
    chance = plain_chance(taught)
    heard = {gram[2] for given in taught for gram in trigrams(given)}
    assert sum(chance(("the", "cat", w)) for w in [*heard, "unheard"]) == pytest.approx(1)
    assert found == pytest.approx({i: -sum(math.log10(chance(g)) for g in trigrams(t)) / len(trigrams(t)) for i, t in asked.items()})
