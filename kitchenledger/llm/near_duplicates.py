"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import list_array, word_hashes, words

MIX = np.uint64(0x9E3779B97F4A7C15)


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """The number of bands of ``rows`` minima that bring pairs of this similarity together with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def shingles(hashes: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and their number for each text; a shorter text is one run."""
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    begin = np.repeat(np.cumsum(lengths) - lengths, counts)
    at = begin + np.arange(len(begin)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.concatenate([hashes.astype(np.uint64), np.zeros(size, np.uint64)])
    last = np.repeat(np.cumsum(lengths), counts)
    mixed = np.zeros(len(at), np.uint64)
    for offset in range(size):
        word = np.where(at + offset < last, padded[at + offset], np.uint64(offset))
        mixed = (mixed ^ word) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed, counts


def signatures(runs: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band, each over the minima of ``rows`` permutations of the text's shingles."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 2**32, bands * rows, np.uint32) | np.uint32(1)
    masks = draw.integers(0, 2**32, bands * rows, np.uint32)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    minima = np.empty((bands * rows, len(filled)), np.uint32)
    first = 0
    while first < len(filled):  # some texts at a time, so that their shingles stay in the processor's cache
        stop = max(first + 1, int(np.searchsorted(starts, starts[first] + 50_000)))
        end = starts[stop] if stop < len(filled) else len(short)
        part, cuts = short[starts[first]:end], starts[first:stop] - starts[first]
        for i in range(bands * rows):
            minima[i, first:stop] = np.minimum.reduceat((part ^ masks[i]) * factors[i], cuts)
        first = stop
    joined = np.zeros((bands, len(filled)), np.uint64)
    for row in range(rows):
        joined = (joined ^ minima[row::rows].astype(np.uint64)) * MIX
        joined ^= joined >> np.uint64(31)
    out = np.zeros((len(counts), bands), np.int64)
    out[filled] = joined.view(np.int64).T
    return out


def text_key() -> Column:
    """A digest that texts of equal words share."""
    return F.md5(F.array_join(words(F.col("text")), " "))


def sign(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document with a word: its id, text key, number of words and a hash for each band."""
    given = docs.select("doc_id", text_key().alias("text_key"), word_hashes(F.col("text")).alias("hashes")).where(
        F.col("doc_id").isNotNull() & (F.size("hashes") > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lengths = pc.list_value_length(part.column(2)).to_numpy().astype(np.int64)
                runs, counts = shingles(part.column(2).flatten().to_numpy(), lengths, size)
                hashes = signatures(runs, counts, bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(lengths),
                     list_array(np.full(len(hashes), bands), pa.array(hashes.ravel()))],
                    ["doc_id", "text_key", "n_words", "bands"])

    return given.mapInArrow(run, "doc_id long, text_key string, n_words long, bands array<long>")


def link_block(ids: np.ndarray, copies: np.ndarray, right: np.ndarray, sets: list[np.ndarray],
               shared: list[np.ndarray], bucket: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text of a block to the others, weighted by copies, and the least id it is connected to.

    Texts marked ``right`` are compared with the unmarked ones only, unless all
    are unmarked. Texts may meet in several buckets; their link counts in the
    smallest of the buckets that they share.
    """
    sizes = np.array([*map(len, sets)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, run, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen > 1
    run, owner = (np.cumsum(common) - 1)[run][common[run]], owner[common[run]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(run, kind="stable")
    run, owner = run[order], owner[order]
    width = max(64, 4_000_000 // len(sets))
    for first in range(0, int(common.sum()), width):
        low, high = np.searchsorted(run, (first, first + width))
        held = np.zeros((len(sets), min(width, int(common.sum()) - first)), np.float32)
        held[owner[low:high], run[low:high] - first] = 1
        both += held @ held.T
    linked = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    np.fill_diagonal(linked, False)
    if right.any():
        linked &= right[:, None] != right[None, :]
    a, b = np.nonzero(linked)
    first_shared = np.array([min(shared[i] & shared[j]) == bucket for i, j in zip(a.tolist(), b.tolist()) if i < j], bool)
    counted = np.zeros_like(linked)
    upper = a < b
    counted[a[upper], b[upper]] = first_shared
    links = (counted | counted.T) @ copies
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == least).all():
            return links, least
        least = lower


def find_links(docs: DataFrame, texts: DataFrame, size: int, similarity: float, block: int = 256) -> DataFrame:
    """Compare the texts that share a band: per text and block its number of links and the least connected id.

    The texts of a bucket are dealt to chunks of about ``block`` texts, and
    every two chunks meet in a block of their own: large buckets spread over
    many tasks and no pair leaves a task.
    """
    bands = texts.select("rep", "n_words", F.posexplode("bands").alias("band", "hash"))
    buckets = bands.groupBy("band", "hash").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("in_all"), F.bit_xor(F.xxhash64("rep")).alias("mix"),
        F.min("rep").alias("low"), F.max("rep").alias("high")).where("n > 1").select(
        "band", "hash", F.struct(
            F.xxhash64("n", "mix", "low", "high").alias("bucket"),  # buckets of the same texts are one
            F.greatest(F.ceil(F.col("n") / block), F.ceil(F.col("in_all") / 500_000)).cast("int").alias("chunks")).alias("met"))
    members = bands.join(buckets, ["band", "hash"]).groupBy("rep").agg(F.collect_set("met").alias("met"))
    placed = (texts.select("rep", "text_key", "copies").join(members, "rep")
              .join(docs.select(F.col("doc_id").alias("rep"), "text", text_key().alias("text_key")), ["rep", "text_key"])
              .dropDuplicates(["rep", "text_key"])
              .select("rep", "copies", "text", F.col("met.bucket").alias("shared"), F.explode("met").alias("m"))
              .select("*", F.pmod(F.xxhash64("rep"), F.col("m.chunks")).cast("int").alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("m.chunks") - 1)).alias("other"))
              .select(F.col("m.bucket").alias("bucket"), F.least("own", "other").alias("a"),
                      F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).alias("is_right"),
                      "rep", "copies", "shared", "text"))
    blocks = placed.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b").select(
        "bucket", "a", "b", "is_right", "rep", "copies", "shared", word_hashes(F.col("text")).alias("hashes"))

    def compare(members: list[tuple]) -> pa.RecordBatch:
        ids = np.array([m[1] for m in members])
        links, least = link_block(ids, np.array([m[2] for m in members]), np.array([m[0] for m in members]),
                                  [m[4] for m in members], [m[3] for m in members], members[0][5], similarity)
        found = least < ids
        found |= links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found].astype(np.int64)),
                                           pa.array(least[found])], ["rep", "links", "least"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []
        for batch in batches:
            keys = zip(*[batch.column(i).to_pylist() for i in range(3)])
            columns = [batch.column(i).to_pylist() for i in range(3, 7)]
            hashes = batch.column(7)
            for row, at in enumerate(keys):
                if at != key:
                    if len(members) > 1:
                        yield compare(members)
                    key, members = at, []
                of_text = hashes[row].values.to_numpy()
                runs, _ = shingles(of_text, np.array([len(of_text)]), size)
                members.append((*[c[row] for c in columns[:3]], frozenset(columns[3][row]), np.unique(runs), at[0]))
        if len(members) > 1:
            yield compare(members)

    return blocks.mapInArrow(run, "rep long, links long, least long")


def connected(edges: DataFrame) -> DataFrame:
    """The least node that each node of an undirected graph is connected to: (node, root), roots left out.

    Alternates two steps until every node points at its root: larger
    neighbours move to a node's least neighbour, then smaller ones do. Each
    round is kept in the checkpoint folder.
    """
    edges = edges.where("node > root").distinct().checkpoint()
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()
        parents = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(parents, "node")
        moved = small.select("node", F.col("least").alias("root")).union(
            small.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))).distinct().checkpoint()
        roots = moved.select(F.col("root").alias("node")).distinct()
        if moved.join(roots, "node", "left_semi").isEmpty() and moved.groupBy("node").count().where("count > 1").isEmpty():
            return moved
        edges = moved


def near_duplicate_classes(docs: DataFrame, size: int = 5, similarity: float = 0.8, rows: int = 6,
                           recall: float = 0.995) -> DataFrame:
    """Per document: ``class_id``, the least id of its group of near duplicates, and ``n_links``.

    Two texts are linked if the sets of their runs of ``size`` words have at
    least this Jaccard similarity; a text of fewer words is one run. Classes are
    the connected groups. ``n_links`` counts the other documents that a document
    is linked to, copies included. Pairs at exactly ``similarity`` meet with the
    chance ``recall``, closer ones nearly always. Documents without words have
    no links. Rows that share a doc_id make one document; rows without doc_id
    have no class.
    """
    bands = bands_for(similarity, rows, recall)
    signed = (sign(docs, size, bands, rows).groupBy("doc_id")
              .agg(F.min(F.struct("text_key", "n_words", "bands")).alias("s")).select("doc_id", "s.*").checkpoint())
    texts = signed.groupBy("text_key").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"),
        F.first("bands").alias("bands"))
    found = find_links(docs, texts, size, similarity).checkpoint()
    roots = connected(found.select(F.col("rep").alias("node"), F.col("least").alias("root")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    of_text = (texts.select("text_key", "rep", "copies").join(links, "rep", "left")
               .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
               .select("text_key", F.coalesce("root", "rep").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    classes = signed.select("doc_id", "text_key").join(of_text, "text_key").drop("text_key")
    return docs.select("doc_id").distinct().join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; rows without id stay."""
    extra = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
