"""Find benchmark items in documents, also where the copy was edited.

The search is confined to the parts of the texts in which enough short blocks of
an item are found in line, unchanged or with one edit; every copy within the
limit has them. There, windows of an item's size are taken wherever a document
shares some runs of eight characters with the item, more for longer items. Each
window and item is embedded by random walks (CGK): two texts a few edits apart
give outputs that differ in few places. Hashes of sampled output places then
bring windows and items together, and an exact edit distance confirms every
match. Copies that this misses are found by pieces of up to 64 characters: a copy
holds at least one with no more than its share of the edits, and every place in
those parts is compared.
Items too short for this are cut into one piece more than they may have edits; a
copy holds one of the pieces unchanged, and wherever one occurs the edits are counted.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField, StructType)

from kitchenledger.llm.batches import add_columns, code_points, list_array
from kitchenledger.llm.edited_pieces import PIECE, STEP, near_places
from kitchenledger.llm.shared_blocks import grouped, likely_places

GRAM = 8
SHORT = 32  # items below this length are searched by their pieces
MATCH = StructType([StructField("item_id", LongType()), StructField("start", IntegerType()),
                    StructField("similarity", DoubleType())])
FOUND = StructType([StructField("leaks", ArrayType(MATCH, False), False)])
BITS = 22
COUNTERS = 1 << 18
TEXT_BYTES = 1 << 21  # text searched at a time
PART = 64  # the search is confined to parts of so many characters
CELLS = 1 << 23  # embedded characters held at a time
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Plan:
    """How candidates are found: random walks, hash tables per walk, output places per hash,
    and the characters of an item for each run that a window must share with it."""
    walks: int = 2
    tables: int = 40
    places: int = 2
    per_run: int = 14


def grams(flat: np.ndarray) -> np.ndarray:
    """A hash of the eight characters that begin at each position; the last positions have none."""
    base = np.uint32(0x01000193)
    one = (flat + np.uint32(1)) * np.uint32(0x9E3779B1)
    two = one[:-1] * base + one[1:]
    four = two[:-2] * base**2 + two[2:]
    return four[:-4] * base**4 + four[4:]


def blocks(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Texts of similar size, as many at a time as their embeddings fit ``CELLS``; one at least."""
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        room = 3 * sizes[order[start:]] * np.arange(1, len(order) - start + 1)
        stop = start + max(1, int(np.searchsorted(room, CELLS, "right")))
        yield order[start:stop]
        start = stop


def pieces(item: str, most: int) -> list[tuple[int, str]]:
    """The item cut into ``most`` + 1 pieces, with the place of each."""
    cuts = [i * len(item) // (most + 1) for i in range(most + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def may_be_within(item: str, text: str, most: int) -> bool:
    """False where ``most`` edits cannot turn ``item`` into a part of ``text``: an edit breaks three runs of three at most."""
    held = {text[i:i + 3] for i in range(len(text) - 2)}
    broken = 0
    for i in range(len(item) - 2):
        if item[i:i + 3] not in held:
            broken += 1
            if broken > 3 * most:
                return False
    return True


def edits_within(item: str, text: str, most: int | None = None) -> int:
    """The least number of edits that turn ``item`` into some part of ``text``, by bit-parallel columns.

    Where that is more than ``most``, any number above it may be returned.
    """
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    most = len(item) if most is None else most
    hopeless = len(text) + most
    for place, letter in enumerate(text):
        if score > hopeless - place and best > most:  # a column lowers the score by one at most
            break
        equal = masks.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, score)
    return best


class Benchmark:
    """The items' runs of characters, the hash tables of their embeddings, and the pieces of short ones."""

    def __init__(self, items: list[tuple[int, str]], plan: Plan, similarity: float):
        self.plan, self.similarity = plan, similarity
        self.items = [item for item in items if len(item[1]) >= SHORT]
        self.short = [item for item in items if 0 < len(item[1]) < SHORT]
        found: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(self.short):
            for place, piece in pieces(text, self.most(text)):
                found.setdefault(piece, []).append((i, place))
        self.pieces = list(found.items())
        flat, self.sizes = code_points(pa.array([text for _, text in self.items], pa.string()))
        begin = np.cumsum(self.sizes) - self.sizes
        self.long_pieces, self.piece_most, self.piece_end = [], [], []
        for i, (_, text) in enumerate(self.items):
            for place, piece in pieces(text, -(-len(text) // PIECE) - 1):
                self.long_pieces.append(flat[begin[i] + place:begin[i] + place + len(piece)])
                self.piece_most.append(self.most(text) * len(piece) // len(text))
                self.piece_end.append((i, place + len(piece)))
        most = np.array([self.most(text) for _, text in self.items], np.int64)
        self.blocks = grouped(np.split(flat, begin[1:]) if self.items else [], most)
        self.longest = int(self.sizes.max(initial=0))
        draw = np.random.default_rng(11)
        steps = 3 * self.longest
        self.factors = draw.integers(1, 2**32, (plan.walks, steps), np.uint32) | np.uint32(1)
        self.shifts = draw.integers(0, 2**32, (plan.walks, steps), np.uint32)
        self.sampled = draw.random((plan.walks, plan.tables, plan.places))
        runs = grams(flat) if self.items else np.zeros(0, np.uint32)
        owner = np.repeat(np.arange(len(self.items)), self.sizes)[:len(runs)]
        offset = np.arange(len(runs)) - begin[owner]
        inside = offset <= self.sizes[owner] - GRAM
        order = np.argsort(runs[inside], kind="stable")
        self.runs, self.run_item, self.run_offset = (x[inside][order] for x in (runs, owner, offset))
        self.first = np.searchsorted(self.runs >> np.uint32(32 - BITS), np.arange((1 << BITS) + 1)).astype(np.int32)
        keys = self.hashes(flat, begin, self.sizes)
        which = np.tile(np.arange(len(self.items)), len(keys))
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys, self.key_item = keys.ravel()[order], which[order]

    def most(self, item: str) -> int:
        """The edits that a copy of the item may have."""
        return int((1 - self.similarity) * len(item) + 1e-9)

    def hashes(self, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One hash per table and window of the places sampled from the window's embeddings."""
        keys = np.zeros((self.plan.walks * self.plan.tables, len(starts)), np.uint64)
        padded = np.concatenate([flat, np.zeros(1, np.uint32)])  # past the end all places read the last one
        for block in blocks(sizes):
            keys[:, block] = self.block_hashes(padded, starts[block], sizes[block])
        return keys

    def block_hashes(self, padded: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        plan, found, past = self.plan, [], len(padded) - 1
        for walk in range(plan.walks):
            ahead = np.zeros(len(starts), np.int64)
            out = np.empty((3 * int(sizes.max()), len(starts)), np.uint32)
            for step in range(len(out)):
                letter = padded[np.where(ahead < sizes, np.minimum(starts + ahead, past), past)]
                out[step] = letter
                ahead += (letter * self.factors[walk, step] + self.shifts[walk, step]) >> np.uint32(31)
            for table in range(plan.tables):
                key = (sizes * 4096 + walk * plan.tables + table).astype(np.uint64) * MIX
                for place in self.sampled[walk, table]:
                    # Walks move on about every second step, so the text lasts for about twice its length.
                    key = (key ^ out[(place * 2 * sizes).astype(np.int64), np.arange(len(sizes))]) * MIX
                    key ^= key >> np.uint64(31)
                found.append(key)
        return np.array(found, np.uint64)

    def windows(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the windows that share enough runs, in line, with an item of that size."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(flat) < GRAM or not self.items:
            return none
        runs = grams(flat)
        top = runs >> np.uint32(32 - BITS)
        low = self.first[top]
        count = self.first[top + np.uint32(1)] - low
        at = np.flatnonzero(count)
        low, count = low[at].astype(np.int64), count[at]
        index = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        same = self.runs[index] == runs[at]
        index, start, item = index[same], at[same] - self.run_offset[index[same]], self.run_item[index[same]]
        need = np.maximum(2, self.sizes // self.plan.per_run)[item]
        # A first count per 32 places and item, in shared counters, leaves few hits to sort.
        bin_of = (start >> 5) * len(self.items) + item
        counted = np.bincount(bin_of & COUNTERS - 1, minlength=COUNTERS).astype(np.int32)
        beside = np.maximum(counted[bin_of + len(self.items) & COUNTERS - 1], counted[bin_of - len(self.items) & COUNTERS - 1])
        likely = counted[bin_of & COUNTERS - 1] + beside >= need
        start, item, need = start[likely], item[likely], need[likely]
        if not len(start):
            return none
        place = np.concatenate([start >> 5, (start >> 5) + 1])  # bins of 64 places that overlap by half
        key = (place + 2**20) * len(self.items) + np.tile(item, 2)
        order = np.argsort(key, kind="stable")
        _, first, votes = np.unique(key[order], return_index=True, return_counts=True)
        chosen = order[(first + votes // 2)[votes >= need[order[first] % len(start)]]] % len(start)
        found = np.unique(np.clip(start[chosen], 0, len(flat)) * (self.longest + 1) + self.sizes[item[chosen]])
        return found // (self.longest + 1), found % (self.longest + 1)

    def short_places(self, text: str) -> Iterator[tuple[int, int]]:
        """(start, short item) wherever a piece of a short item occurs."""
        if not self.pieces or not text:
            return
        if not hasattr(self, "automaton"):  # built where it is used
            self.automaton = ahocorasick.Automaton()
            for piece, where in self.pieces:
                self.automaton.add_word(piece, (len(piece), where))
            self.automaton.make_automaton()
        for end, (size, where) in self.automaton.iter(text):
            for i, place in where:
                yield end + 1 - size - place, i

    def search(self, flat: np.ndarray) -> list[tuple[int, int]]:
        """(window start, item index) of every pair that shares a hash."""
        starts, sizes = self.windows(flat)
        pairs = []
        for first in range(0, len(starts), 4000):
            part = slice(first, first + 4000)
            keys = self.hashes(flat, starts[part], sizes[part])
            low = np.searchsorted(self.keys, keys)
            count = np.searchsorted(self.keys, keys, "right") - low
            table, window = np.nonzero(count)
            low, count = low[table, window], count[table, window]
            index = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs += np.unique(starts[first + np.repeat(window, count)] * len(self.items) + self.key_item[index]).tolist()
        return [divmod(pair, len(self.items)) for pair in sorted(set(pairs))]

    def likely_parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in the text that may belong to a copy, with some before and after, and the items it may be of."""
        if self.blocks is None:
            return np.arange(len(flat)), np.arange(len(self.items))
        if not self.blocks or not len(flat):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin, end, item = likely_places(flat, self.blocks)
        beside, last = self.sizes[item] + PART, -(-len(flat) // PART)
        change = np.bincount(np.clip((begin - beside) // PART, 0, last), minlength=last + 1) \
            - np.bincount(np.clip(-(-(end + beside) // PART), 0, last), minlength=last + 1)
        parts = np.flatnonzero(np.cumsum(change) > 0)
        places = (parts[:, None] * PART + np.arange(PART)).ravel()
        return places[places < len(flat)], np.unique(item)

    def edited_places(self, flat: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(end of a piece, start of its item, item index), to about a step, wherever a piece has its share of edits at most."""
        chosen = np.flatnonzero(np.isin([i for i, _ in self.piece_end], items))
        for end, piece in near_places(flat, [self.long_pieces[i] for i in chosen], np.array(self.piece_most)[chosen]):
            i, offset = self.piece_end[chosen[piece]]
            yield end, end - STEP // 2 - offset, i


def matches(texts: pa.Array, benchmark: Benchmark) -> list[list[tuple[int, int, float]]]:
    """(item id, start, similarity) of the items found in each text, the best place of each."""
    rows = [text or "" for text in texts.to_pylist()]
    flat, _ = code_points(pa.array(["\0".join(rows)], pa.string()))
    begin = np.cumsum([0, *[len(row) + 1 for row in rows]])
    best: list[dict[int, tuple[float, int]]] = [{} for _ in rows]

    def compare(row: int, start: int, item_id: int, item: str, rough: bool = False) -> None:
        """Keep the place if the item is similar enough there, and more so than where it was found before.

        A ``rough`` start is replaced by the last one that needs no more edits.
        """
        known = best[row].get(item_id)
        if known and known[0] == 1:
            return
        if rows[row].startswith(item, max(0, start)):
            best[row][item_id] = 1.0, max(0, start)
            return
        most = benchmark.most(item)
        slack = most + (32 if len(item) >= SHORT else 0)
        first = max(0, start - slack)
        part = rows[row][first:max(0, start) + len(item) + slack]
        if not may_be_within(item, part, most):
            return
        edits = edits_within(item, part, most)
        like = 1 - edits / len(item)
        if edits <= most and (not known or like > known[0]):
            if rough:
                start = first + bisect(range(len(part)), edits, key=lambda cut: edits_within(item, part[cut:])) - 1
            best[row][item_id] = like, max(0, start)

    places, items = benchmark.likely_parts(flat)
    likely = flat[places]
    for start, i in benchmark.search(likely):
        start = int(places[min(start, len(places) - 1)])
        middle = min(start + len(benchmark.items[i][1]) // 2, len(flat))
        row = min(int(np.searchsorted(begin, middle, "right")) - 1, len(rows) - 1)
        compare(row, start - int(begin[row]), *benchmark.items[i])
    for end, start, i in benchmark.edited_places(likely, items):
        moved = int(places[min(end, len(places)) - 1]) + 1 - min(end, len(places))
        end, start = end + moved, start + moved
        near = np.searchsorted(begin, [max(0, end - STEP), end - 1], "right") - 1
        for row in range(near[0], min(near[1], len(rows) - 1) + 1):
            compare(row, start - int(begin[row]), *benchmark.items[i], rough=True)
    for row, text in enumerate(rows):
        for start, i in benchmark.short_places(text):
            compare(row, start, *benchmark.short[i])
    return [[(item_id, start, like) for item_id, (like, start) in sorted(found.items())] for found in best]


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, plan: Plan = Plan(),
               max_letters: int = 8_000_000, keep: list[str] | None = None) -> DataFrame:
    """Add ``leaks``: the benchmark items found in each document, with place and similarity.

    An item is found if some part of the text is within (1 - ``similarity``)
    edits per character of it, wherever they are. Null and empty items are ignored;
    a null text has no leaks. Items are handed to the tasks in parts of about
    ``max_letters`` characters, so a larger benchmark takes more passes and not
    more memory.
    """
    items = benchmark.where(F.length("text") > 0).select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / max_letters))
    found = None
    for part in range(parts):
        rows = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()]
        shared = docs.sparkSession.sparkContext.broadcast(Benchmark(sorted(rows, key=str), plan, similarity) if rows else None)

        def compute(texts: pa.Array, shared=shared) -> list[pa.Array]:
            of_row = matches(texts, shared.value) if shared.value else [[] for _ in texts]
            flat = [match for row in of_row for match in row]
            columns = [*zip(*flat)] or [(), (), ()]
            values = pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.float64())],
                MATCH.fieldNames())
            return [list_array(np.array([*map(len, of_row)], np.int64), values)]

        if found is None:
            found = add_columns(docs, "text", FOUND, compute, keep, TEXT_BYTES)
        else:
            more = add_columns(found.withColumnRenamed("leaks", "__leaks"), "text", FOUND, compute, max_bytes=TEXT_BYTES)
            found = more.withColumn("leaks", F.concat("__leaks", "leaks")).drop("__leaks")
    return found


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = find_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item, with all their columns as they are."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    found = find_leaks(docs.select("text", F.struct(*names).alias("__row")), benchmark, keep=["__row"])
    return found.where(F.size("leaks") == 0).select("__row.*")
