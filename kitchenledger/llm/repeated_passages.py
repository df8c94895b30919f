"""Remove passages that an earlier document already holds.

A passage is thirteen words or more. Every document is cut into blocks of
seven words, which do not overlap; any thirteen words hold one whole block.
The index of all blocks is a bit table of fixed size. It is probed with every
run of seven words: where a run hits a block of another document, the hit is
extended to all runs of thirteen words around it, and those are compared in
full between documents. A table that fills up lets more runs pass to that
comparison, and the result stays the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import list_array, slices, word_hashes

BLOCK, WINDOW = 7, 13
BITS, PARTS = 28, 64  # size of the table as a power of two, and the parts it is built in
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the run of ``size`` words that begins at each word, past the end filled up with zeros."""
    padded = np.concatenate([hashes.view(np.uint64), np.zeros(size, np.uint64)])
    mixed = np.full(len(hashes), size, np.uint64)
    for offset in range(size):
        mixed = (mixed ^ padded[offset:len(hashes) + offset]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed


def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the table that stand for a key."""
    return keys & np.uint64(2**BITS - 1), keys >> np.uint64(64 - BITS)


def in_documents(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of some documents, with each word's document, place and number of words from it on."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return column.flatten().to_numpy(), owner, place, lengths[owner] - place


def pack(shares: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each share, holding its values of every column as bytes.

    The bytes are those of the differences between neighbours, all first bytes
    before all second ones, which leaves long runs of zeros for the shuffle to
    compress.
    """
    order = np.argsort(shares, kind="stable")
    share, begins = np.unique(shares[order], return_index=True)
    cuts = [*begins.tolist(), len(order)]
    packed = [[np.diff(ordered[a:b], prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(cuts, cuts[1:])]
              for ordered in (column[order] for column in columns)]
    return pa.RecordBatch.from_arrays([pa.array(share)] + [pa.array(column, pa.binary()) for column in packed],
                                      ["share", *map(str, range(len(columns)))])


def unpack(rows: list[tuple[bytes, ...]]) -> list[np.ndarray]:
    """The columns that ``pack`` was given, of all rows together."""
    return [np.concatenate([np.cumsum(np.frombuffer(cell, np.uint8).reshape(8, -1).T.copy().view(np.int64)) for cell in column])
            for column in zip(*rows)]


def by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of one share after another, from packed rows sorted by share."""
    current, rows = None, []
    for batch in batches:
        for share, *cells in zip(*(column.to_pylist() for column in batch.columns)):
            if share != current and rows:
                yield unpack(rows)
                rows = []
            current = share
            rows.append(tuple(cells))
    if rows:
        yield unpack(rows)


def spread(keys: np.ndarray, shares: int) -> np.ndarray:
    """The share that each key belongs to."""
    return ((keys.view(np.uint64) * MIX >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def block_table(docs: DataFrame) -> np.ndarray:
    """Two bit tables, packed: places of any block, and places hit by two blocks or more."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                hashes, _, place, left = in_documents(batch.column(0).slice(start, 2000))
                at = np.sort(np.concatenate(places(runs(hashes, BLOCK)[(place % BLOCK == 0) & (left >= BLOCK)]))).view(np.int64)
                if len(at):
                    yield pack(at >> (BITS - 6), [at])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(0, np.uint8)

        def done() -> pa.RecordBatch:
            bits = np.packbits(counts > 0).tobytes() + np.packbits(counts > 1).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([bits])], ["part", "bits"])

        for batch in batches:
            for share, cell in zip(*(column.to_pylist() for column in batch.columns)):
                if share != current:
                    if current is not None:
                        yield done()
                    current, counts = share, np.zeros(2**(BITS - 6), np.uint8)
                found, n = np.unique(unpack([(cell,)])[0] & (2**(BITS - 6) - 1), return_counts=True)
                counts[found] = np.minimum(counts[found] + np.minimum(n, 2), 2)
        if current is not None:
            yield done()

    parts = (docs.select(word_hashes(F.col("text"))).mapInArrow(emit, "share long, `0` binary")
             .repartition(PARTS, "share").sortWithinPartitions("share").mapInArrow(merge, "part long, bits binary").toArrow())
    table = np.zeros((2, PARTS, 2**(BITS - 9)), np.uint8)
    for part, bits in zip(parts.column(0).to_pylist(), parts.column(1)):
        table[:, part] = np.frombuffer(bits.as_buffer(), np.uint8).reshape(2, -1)
    return table.reshape(2, -1)


def after_first(run: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document id has the same run."""
    order = np.lexsort((doc, run))
    begins = np.diff(run[order], prepend=~run[order[:1]]) != 0
    later = np.empty(len(run), bool)
    later[order] = doc[order] > doc[order][begins][np.cumsum(begins) - 1]
    return later


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Per document the ranges of words, as begin, end, begin, end, covered by thirteen words of an earlier document.

    Runs travel in packed rows, first to the share of the least block in them,
    which equal runs have in common and neighbours often do. There the smallest
    document id with each run is found. Then they go to the share of their
    document. Of equal runs in one batch only those of its first document are
    compared further, so a passage that very many documents hold stays small.
    """
    table = docs.sparkSession.sparkContext.broadcast(block_table(docs))
    shares = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("hashes")).where(
        F.col("doc_id").isNotNull() & (F.size("hashes") >= WINDOW))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                hashes, owner, place, left = in_documents(part.column(2))
                own = (place % BLOCK == 0).astype(np.int64)  # a document's own block counts if another one hits its place
                hit = left >= BLOCK
                blocks = runs(hashes, BLOCK)
                for bit in places(blocks):
                    hit &= (table.value[own, bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                total = np.concatenate([[0], np.cumsum(hit), np.full(WINDOW, hit.sum())])
                near = total[WINDOW - BLOCK + 1:][:len(hit)] > total[:len(hit)]
                at = np.flatnonzero(near & (left >= WINDOW))
                if len(at):
                    doc, text = (part.column(i).to_numpy()[owner[at]] for i in (0, 1))
                    run = runs(hashes, WINDOW)[at].view(np.int64)
                    settled = after_first(run, doc)
                    least = np.min([blocks[at + i] for i in range(WINDOW - BLOCK + 1)], axis=0).view(np.int64)
                    yield pack(spread(np.where(settled, doc, least), shares),
                               [np.where(settled, 0, run), doc, text, place[at], settled.astype(np.int64)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for run, doc, text, start, settled in by_share(batches):
            repeated = np.flatnonzero((settled == 1) | after_first(run, doc))
            waiting.append([doc[repeated], text[repeated], start[repeated]])
            size += len(repeated)
            if size > 2_000_000:
                yield pack_by_document(waiting)
                waiting, size = [], 0
        if size:
            yield pack_by_document(waiting)

    def pack_by_document(waiting: list[list[np.ndarray]]) -> pa.RecordBatch:
        doc, text, start = (np.concatenate(column) for column in zip(*waiting))
        order = np.lexsort((start, text, doc))
        return pack(spread(doc[order], shares), [doc[order], text[order], start[order]])

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in by_share(batches):
            order = np.lexsort((columns[2], columns[1], columns[0]))
            doc, text, start = (column[order] for column in columns)
            new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1])])
            begins = np.flatnonzero(new | (np.diff(start, prepend=0) > WINDOW))
            ends = start[np.append(begins[1:], len(start)) - 1] + WINDOW
            first = np.flatnonzero(new[begins])
            bounds = np.column_stack([start[begins], ends]).ravel().astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[begins][first]), pa.array(text[begins][first]),
                 list_array(2 * np.diff(np.append(first, len(begins))), pa.array(bounds))], ["doc_id", "text_hash", "ranges"])

    def columns(count: int) -> str:
        return "share long, " + ", ".join(f"`{i}` binary" for i in range(count))

    return (given.mapInArrow(probe, columns(5)).repartition("share").sortWithinPartitions("share")
            .mapInArrow(compare, columns(3)).repartition("share").sortWithinPartitions("share")
            .mapInArrow(join_up, "doc_id long, text_hash long, ranges array<int>"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: number of words, how many an earlier document already holds, and the kept words.

    Words are compared as they are, and kept ones are joined by one space. A
    null text has no words. Documents come in order of doc_id; rows without one,
    or with the same one, do not take words from each other.
    """
    ranges = repeated_ranges(docs).withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})
    joined = docs.select("doc_id", "text").join(
        ranges, (F.col("doc_id") == F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text")), "left").select("doc_id", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text, ranges in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = WORD.findall(text or "")
                    bounds = [0, *(ranges or []), len(words)]
                    kept = [word for begin, end in zip(bounds[::2], bounds[1::2]) for word in words[begin:end]]
                    rows.append((len(words), len(words) - len(kept), " ".join(kept)))
                columns = [*zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2])],
                                                 ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and a digest of the text that is kept."""
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
