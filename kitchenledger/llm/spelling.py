"""Group spelling variants: rare words that are one letter away from a common one.

Words are arranged in a trie by how often each group of letters occurs in them,
one level per group. One inserted, deleted or replaced letter changes these
counts by one too many and one too few at most, so a depth-first search that may
spend one of each reaches every near word; the words at the leaves it reaches
are compared letter by letter. Two near words share their first or their second
half, so the words that share a half are searched together, apart from others.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import code_points

LETTERS = "[A-Za-zÀ-ÿ]+"
# Groups of letters of similar frequency in European languages; all others form one more.
LETTER_GROUPS = ("e", "a", "i", "n", "o", "t", "r", "s", "hl", "dmu", "cgp")
GROUP_OF = np.full(256, len(LETTER_GROUPS), np.int64)
for _group, _letters in enumerate(LETTER_GROUPS):
    GROUP_OF[[ord(letter) for letter in _letters]] = _group
MOST = 253  # longer counts are held here, which never widens a difference
ROWS = 50_000  # words searched in one go


def word_counts(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """Words of letters with A-Z in lower case, and how often they occur; short and rare ones are left out."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Trie:
    """Words by group and letter counts. A node is its place among the sorted nodes of its level."""

    def __init__(self, group: np.ndarray, counts: np.ndarray):
        self.counts, self.levels, node = counts, [], group
        for level in range(counts.shape[1]):
            nodes, node = np.unique(node * 256 + counts[:, level], return_inverse=True)
            self.levels.append(nodes)
        self.members = np.argsort(node, kind="stable")
        self.first = np.searchsorted(node[self.members], np.arange(len(self.levels[-1]) + 1))

    def search(self, who: np.ndarray, node: np.ndarray, level: int = 0, surplus: int = 1, deficit: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth-first from ``node``: pairs of a word and one at a leaf within its budget."""
        if level == len(self.levels):
            size = self.first[node + 1] - self.first[node]
            at = np.repeat(self.first[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield np.repeat(who, size), self.members[at]
            return
        for change in (0, 1, -1):
            if change > surplus or -change > deficit:
                continue
            wanted = node * 256 + self.counts[who, level] + change
            child = np.minimum(np.searchsorted(self.levels[level], wanted), len(self.levels[level]) - 1)
            there = self.levels[level][child] == wanted
            if there.any():
                yield from self.search(who[there], child[there], level + 1, surplus - (change > 0), deficit - (change < 0))


def one_letter_apart(short: str, other: str) -> bool:
    """Whether one letter is replaced in ``short``, or inserted into it, to give ``other``."""
    same = 0
    for x, y in zip(short, other):
        if x != y:
            break
        same += 1
    return short != other and short[same + (len(short) == len(other)):] == other[same + 1:]


def near_within(table: pa.Table) -> pa.Table:
    """Near words among rows that share a half: both directions, each pair in one half only."""
    keys, group, size = np.unique(table["half"].to_numpy(), return_inverse=True, return_counts=True)
    table, group = table.filter(pa.array(size[group] > 1)), group[size[group] > 1]
    words, n = table["word"].to_pylist(), table["n"].to_pylist()
    cut, second = table["cut"].to_pylist(), table["second"].to_pylist()
    flat, sizes = code_points(table["word"].combine_chunks())
    groups = len(LETTER_GROUPS) + 1
    place = np.repeat(np.arange(len(words)), sizes) * groups + GROUP_OF[flat]
    counts = np.minimum(np.bincount(place, minlength=len(words) * groups), MOST).reshape(-1, groups) + 1
    found = [], [], []
    # Words of the group's own length look for others of that length and for longer ones.
    asking = np.flatnonzero(table["own"].to_numpy(zero_copy_only=False))
    for who, others in Trie(group, counts).search(asking, group[asking]) if len(asking) else ():
        for i, j in zip(who.tolist(), others.tolist()):
            a, b, p = words[i], words[j], cut[i]
            shared = a[:p] == b[:p]
            if second[i]:
                tail = len(b) - len(a) + p
                near = not shared and a[p:] == b[tail:] and one_letter_apart(a[:p], b[:tail])
            else:
                near = shared and one_letter_apart(a[p:], b[p:])
            if near:
                for word, other in ((i, j), (j, i)) if len(b) > len(a) else ((i, j),):
                    for column, value in zip(found, (words[word], words[other], n[other])):
                        column.append(value)
    return pa.table([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word`` and ``near`` that are one letter apart, with the count of ``near``."""
    length = F.length("word")
    # A word meets others of its length, and shorter ones by one, cut in halves by the shorter length.
    halves = [F.struct((length - less).alias("size"), F.lit(less == 0).alias("own"), F.lit(second).alias("second"))
              for less in (0, 1) for second in (False, True)]
    cut = F.floor(F.col("size") / 2).cast("int")
    half = F.when(F.col("second"), F.expr("right(word, size - cut)")).otherwise(F.expr("left(word, cut)"))
    rows = (words.select("word", "n", F.inline(F.array(*halves))).withColumn("cut", cut)
            .select("word", "n", "own", "second", "cut", F.xxhash64("size", "second", half).alias("half")))
    parts = max(1, math.ceil(4 * words.count() / ROWS))
    return rows.groupBy(F.pmod("half", F.lit(parts))).applyInArrow(near_within, "word string, near string, near_n long")


def roots(forms: DataFrame, hops: int) -> DataFrame:
    """Follow ``word`` to ``form`` up to ``hops`` times, twice as far in each join."""
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(hops)) if hops > 1 else 0):
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return found


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of ``min_chars`` letters and ``min_count`` occurrences or more.

    ``form`` is the most frequent word one letter away (the first in code-point
    order among equals) if it occurs ``ratio`` times as often, which is 2 or more;
    else null. ``root`` follows forms to the last one. Null texts have no words;
    repeated rows count each time.
    """
    words = word_counts(docs, min_chars, min_count).checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    most = words.agg(F.max("n")).first()[0] or min_count
    found = roots(formed.where("form is not null"), math.ceil(math.log(max(most / min_count, 1), ratio)) + 1)
    return formed.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
