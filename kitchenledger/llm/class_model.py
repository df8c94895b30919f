"""Scores of texts under a class-based bigram model.

The chance of a word is the chance of its class after the word before, times
the chance of the word in its class. Words are assigned to classes by exchange
clustering in two steps:

* The most frequent words, and groups of the others by their ending, are
  exchanged between classes one by one, on a table of bounded size. These classes
  stand for the word before.
* Every word that occurs often enough then moves to the class that makes its own
  occurrences most likely, round after round. How often each word follows each
  class stays spread over the cluster; only sums over classes reach the driver.

Rarer words and new ones have the class of their ending. Every count comes from
the whole training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import list_array, slices

FREQUENT, ENDINGS, CLASSES = 960, 64, 40
END = FREQUENT + ENDINGS  # the type of the mark that ends a text, and the context that begins one
TYPES = END + 1
END_KEY = -1
LEAST = 5  # occurrences from which on a word has a class of its own choice
ROUNDS = 3


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens as (hash, ending), the index of each token of the texts among them, and tokens per text.

    Tokens are words and the mark that ends each text, which comes last among the
    distinct ones. A to Z are lower-cased, other letters stay.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    flat = split.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[real.to_numpy(zero_copy_only=False)]
    coded = flat.filter(real).dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    keys, endings = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(distinct):
        keys = pd.util.hash_array(distinct, categorize=False).view(np.int64)
        keys[keys == END_KEY] = 0
        last = pc.utf8_slice_codeunits(coded.dictionary, -2).dictionary_encode()
        groups = pd.util.hash_array(last.dictionary.to_numpy(zero_copy_only=False), categorize=False) % ENDINGS
        endings = groups.astype(np.int64)[last.indices.to_numpy()]
    lengths = np.bincount(owner, minlength=len(texts)) + 1
    now = np.full(lengths.sum(), len(keys))
    inside = np.ones(len(now), bool)
    inside[np.cumsum(lengths) - 1] = False
    now[inside] = coded.indices.to_numpy()
    return np.append(keys, END_KEY), np.append(endings, ENDINGS), now, lengths


class Lookup:
    """Values of a bounded number of words, by key."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], [value[order] for value in values]

    def find(self, keys: np.ndarray, *missing: np.ndarray | int) -> list[np.ndarray]:
        """The values of each key, or those of ``missing`` where it is not held."""
        if not len(self.keys):
            return [np.broadcast_to(value, len(keys)) for value in missing]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[at] == keys
        return [np.where(held, value[at], other) for value, other in zip(self.values, missing)]


def types_before(leading: Lookup, keys: np.ndarray, endings: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The type of each token and of the one before; the first token of a text follows an end mark."""
    types = leading.find(keys, FREQUENT + endings)[0][now]
    return types, np.concatenate([[END], types[:-1]])[:len(types)]


def leading_words(texts: DataFrame) -> np.ndarray:
    """Keys of the most frequent words of all texts, most frequent first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                keys, _, now, _ = tokens(part.column(0))
                counts = np.bincount(now, minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys[:-1]), pa.array(counts[:-1])], ["key", "n"])

    counts = texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.array([r.key for r in counts.orderBy(F.desc("n"), "key").limit(FREQUENT).collect()], np.int64)


def count_pairs(texts: DataFrame, shared) -> np.ndarray:
    """How often each type follows each type: a table of fixed size, summed over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TYPES * TYPES, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                types, before = types_before(shared.value, *tokens(part.column(0))[:3])
                total += np.bincount(before * TYPES + types, minlength=TYPES * TYPES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(TYPES * TYPES)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(TYPES, TYPES)


def exchange(pairs: np.ndarray, rounds: int = 6) -> np.ndarray:
    """Assign types to classes: each in turn moves to the class that raises the likelihood of the pairs most."""
    frequency = pairs.sum(0) + pairs.sum(1)
    classes = np.empty(TYPES, np.int64)
    classes[np.argsort(-frequency, kind="stable")] = np.arange(TYPES) % (CLASSES - 1)
    classes[END] = CLASSES - 1  # the end mark has a class of its own
    member = np.eye(CLASSES)[classes]
    joint = member.T @ pairs @ member
    gain = lambda n: n * np.log(np.maximum(n, 1))
    for _ in range(rounds):
        moved = 0
        for word in np.argsort(-frequency, kind="stable"):
            if word == END or not frequency[word]:
                continue
            old, itself = classes[word], pairs[word, word]
            member[word] = 0
            after, before = pairs[word] @ member, pairs[:, word] @ member
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= itself
            sides, row_sums, column_sums = np.arange(CLASSES), joint.sum(1), joint.sum(0)
            corner = joint[sides, sides]
            change = ((gain(joint + after) - gain(joint)).sum(1) + (gain(joint.T + before) - gain(joint.T)).sum(1)
                      - gain(corner + after) - gain(corner + before) + gain(corner) + gain(corner + after + before + itself)
                      - gain(row_sums + after.sum() + itself) + gain(row_sums)
                      - gain(column_sums + before.sum() + itself) + gain(column_sums))
            change[CLASSES - 1] = -np.inf
            new = int(change.argmax()) if change.max() > change[old] + 1e-9 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += itself
            member[word, new], classes[word] = 1, new
            moved += new != old
        if not moved:
            break
    return classes


def word_contexts(texts: DataFrame, shared) -> DataFrame:
    """Per distinct token of all texts: its count ``n``, and how often it follows each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading, classes = shared.value
        for batch in batches:
            for part in slices(batch, "text", 32 << 20):
                keys, endings, now, _ = tokens(part.column(0))
                _, before = types_before(leading, keys, endings, now)
                seen, counts = np.unique(now * CLASSES + classes[before], return_counts=True)
                token, place = seen // CLASSES, (seen % CLASSES).astype(np.int8)
                yield pa.RecordBatch.from_arrays([pa.array(keys[token]), pa.array(endings[token].astype(np.int8)),
                                                  pa.array(place), pa.array(counts)], ["key", "ending", "before", "n"])

    # One shuffle serves both sums: a token has one row per class and batch at most.
    return (texts.select("text").mapInArrow(run, "key long, ending byte, before byte, n long").repartition("key")
            .groupBy("key", "ending", "before").agg(F.sum("n").alias("n"))
            .groupBy("key", "ending").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("follows")))


def log_steps(joint: np.ndarray, words: np.ndarray, of_ending: np.ndarray) -> np.ndarray:
    """log10 chance of a class after each class, shared out evenly over what the class holds.

    A class holds the occurrences of its words, one more for each word, and one
    for the new words of each ending that belongs to it.
    """
    size = joint.sum(0)
    usual = (size + 1) / (size.sum() + CLASSES)
    holds = np.maximum(size + words + np.bincount(of_ending[:ENDINGS], minlength=CLASSES), 1)
    return np.log10((joint + usual) / (joint.sum(1, keepdims=True) + 1)) - np.log10(holds)


def best_classes(batch: pa.RecordBatch, steps: np.ndarray, of_ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token of ``word_contexts``, and its counts after each class as a table."""
    ending, n, follows = batch.column("ending").to_numpy(), batch.column("n").to_numpy(), batch.column("follows")
    owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(follows).to_numpy())
    before, counts = (column.to_numpy() for column in follows.flatten().flatten())
    table = np.bincount(owner * CLASSES + before, counts, batch.num_rows * CLASSES).reshape(-1, CLASSES)
    likely = (table @ steps)[:, :CLASSES - 1].argmax(1)
    return np.where((n >= LEAST) & (ending < ENDINGS), likely, of_ending[ending]), table


def count_classes(contexts: DataFrame, steps: np.ndarray, of_ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """With each token in its best class: how often each class follows each, and the distinct tokens of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + 1, CLASSES))
        for batch in batches:
            classes, table = best_classes(batch, steps, of_ending)
            total += np.vstack([table.T, np.ones(len(table))]) @ np.eye(CLASSES)[classes]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    rows = contexts.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((CLASSES + 1) * CLASSES)
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    total = total.reshape(-1, CLASSES)
    return total[:-1], total[-1]


def assign_classes(contexts: DataFrame, steps: np.ndarray, of_ending: np.ndarray) -> DataFrame:
    """Per distinct token: its count, its class, and the class that it would have by its ending."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, _ = best_classes(batch, steps, of_ending)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n"), pa.array(classes),
                 pa.array(of_ending[batch.column("ending").to_numpy()])], ["key", "n", "class", "by_ending"])

    return contexts.mapInArrow(run, "key long, n long, class long, by_ending long")


def score_documents(docs: DataFrame, learn_from: str, known: int = 1_000_000) -> DataFrame:
    """Score every text under a model of the texts for which the column ``learn_from`` is true.

    Adds ``n_tokens`` (words and one end mark), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 chance under single
    words with one added to each count) and ``score`` (under the class model).
    A null text is an end mark alone. Words that make up at least one part in
    ``known`` of the training tokens are looked up in place; the others are
    joined with the table of all words.
    """
    training, context = docs.where(learn_from), docs.sparkSession.sparkContext
    frequent = leading_words(training)
    leading = Lookup(frequent, np.arange(len(frequent)))
    pairs = count_pairs(training, context.broadcast(leading))
    classes = exchange(pairs)
    of_ending = classes[FREQUENT:]
    contexts = word_contexts(training, context.broadcast((leading, classes))).checkpoint()

    member = np.eye(CLASSES)[classes]
    steps = log_steps(member.T @ pairs @ member, np.zeros(CLASSES), of_ending)
    for _ in range(ROUNDS - 1):
        steps = log_steps(*count_classes(contexts, steps, of_ending), of_ending)
    words = assign_classes(contexts, steps, of_ending)
    joint, distinct = count_classes(contexts, steps, of_ending)
    steps, total = log_steps(joint, distinct, of_ending), int(joint.sum())
    whole = float(np.log10(total + distinct.sum() + 1))

    # No more than ``known`` words can make up one part in ``known`` of all tokens each.
    usual = words.where(F.col("n") * known >= total).select("key", "n", "class").toArrow()
    model = context.broadcast((leading, Lookup(*[column.to_numpy() for column in usual.columns]), classes, steps))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading, usual, classes, steps = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                keys, endings, now, lengths = tokens(part.column("text"))
                before = classes[types_before(leading, keys, endings, now)[1]]
                seen, own = usual.find(keys, 0, classes[FREQUENT + endings])
                row, log_count, rare = np.repeat(np.arange(len(lengths)), lengths), np.log10(seen + 1)[now], (seen == 0)[now]
                base = np.bincount(row, log_count, len(lengths))
                score = base + np.bincount(row, steps[before, own[now]], len(lengths))
                n_rare = np.bincount(row[rare], minlength=len(lengths))
                later = pa.StructArray.from_arrays([pa.array(keys[now[rare]]), pa.array(before[rare].astype(np.int8))], ["key", "before"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(lengths), pa.array(lengths - n_rare),
                     pa.array(base - lengths * whole), pa.array(score), list_array(n_rare, later)],
                    ["doc_id", learn_from, "n_tokens", "n_known", "base_score", "score", "rare"])

    partly = docs.select("doc_id", learn_from, "text").mapInArrow(
        run, f"doc_id long, {learn_from} boolean, n_tokens long, n_known long, base_score double, score double, "
             "rare array<struct<key: long, before: byte>>").checkpoint().withColumn("row", F.monotonically_increasing_id())
    # Words not looked up were scored as new ones; those that training holds get the difference.
    step = lambda to: F.get(F.lit(steps.ravel()), F.col("before").cast("int") * CLASSES + F.col(to).cast("int"))
    found = (partly.select("row", F.inline("rare")).join(words, "key").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add"), F.sum(step("class") - step("by_ending")).alias("moved")))
    more, add, moved = (F.coalesce(name, F.lit(0)) for name in ("more", "add", "moved"))
    return partly.join(found, "row", "left").select(
        "doc_id", learn_from, "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + add).alias("base_score"), (F.col("score") + add + moved).alias("score"))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Learn from six sevenths of the documents and score all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    learn = docs.select("doc_id", "text", F.coalesce(~held_out, F.lit(True)).alias("learnt"))
    scored = score_documents(learn, "learnt")
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), *scored.columns[2:])
