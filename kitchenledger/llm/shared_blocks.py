"""Tell where a text may hold an item within some edits, by short blocks that survive them.

Each item is cut into blocks of a few characters. A copy with ``most`` edits has
so few of them in each block that twice the number of blocks, less ``most``, is
the least it scores when a block that is left unchanged counts two and one with a
single edit counts one. Where the blocks found in line with each other score less,
there is no copy; no other place is left out.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 1 << 16  # characters searched at a time
LARGE, SMALL = 8, 6  # characters of a block, in items from 64 characters on and in shorter ones
FACTORS = np.random.default_rng(3).integers(1, 2**32, LARGE + 1, np.uint32) | np.uint32(1)


class Hashes:
    """Blocks by a hash, found through the highest bits of it."""

    def __init__(self, hashes: np.ndarray, blocks: np.ndarray):
        bits = min(24, max(18, int(len(hashes)).bit_length() + 2))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.blocks, self.low = hashes[order], blocks[order], np.uint32(32 - bits)
        self.first = np.searchsorted(self.hashes >> self.low, np.arange((1 << bits) + 1)).astype(np.int32)
        self.used = np.diff(self.first) > 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``hashes``, block) of every equal pair."""
        top = (hashes >> self.low).astype(np.intp)
        at = np.flatnonzero(self.used.take(top, mode="clip"))
        top = top[at]
        low = self.first[top].astype(np.int64)
        count = self.first[top + 1] - low
        index = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        same = self.hashes[index] == hashes[at]
        return at[same], self.blocks[index[same]]


class SharedBlocks:
    """Items cut into blocks of ``size`` characters, with the edits that each item may have."""

    def __init__(self, items: list[np.ndarray], most: np.ndarray, size: int):
        self.size, counts = size, np.array([len(item) // size for item in items])
        self.need = 2 * counts - most
        self.reach = np.array([len(item) for item in items]) + most
        self.item = np.repeat(np.arange(len(items)), counts)
        self.offset = (np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
        # Edits move the blocks of a copy apart by ``most`` at most, and an edited block may seem to begin
        # two places off, so all of them are in two neighbouring bins.
        self.shift = np.ceil(np.log2(most + 3)).astype(np.int64)
        blocks = np.concatenate([item[:len(item) // size * size] for item in items]).reshape(-1, size)
        which, factors = np.arange(len(blocks)), FACTORS[:size]
        whole = (blocks * factors).sum(1, dtype=np.uint32)
        shorter = [(np.delete(blocks, i, 1) * factors[:-1]).sum(1, dtype=np.uint32) for i in range(size)]
        self.whole = Hashes(whole, which)
        self.shorter = Hashes(np.concatenate(shorter), np.tile(which, size))
        self.masked = [Hashes(whole - blocks[:, i] * factors[i], which) for i in range(1, size - 1)]

    def hits(self, text: np.ndarray) -> np.ndarray:
        """Sorted keys of bin, block and whether it is unchanged, for every block found with one edit at most.

        One character less covers an edit at either end of a block too. Inside, one
        may be replaced, or stand between two others of the block.
        """
        count, size = len(text) - self.size, self.size
        at = [text[i:i + count] for i in range(size + 1)]
        longer = [at[i] * FACTORS[i] for i in range(size)]
        shorter = sum(longer[1:-1], longer[0])
        whole = shorter + longer[-1]
        found = [self.key(*self.whole.find(whole), 1), self.key(*self.shorter.find(shorter), 0)]
        found += [self.key(*table.find(whole - longer[i]), 0) for i, table in enumerate(self.masked, 1)]
        split = whole
        for i in range(size - 1, 1, -1):  # the characters from the i-th on are one place further
            split = split + (at[i + 1] - at[i]) * FACTORS[i]
            if i < size - 1:
                found.append(self.key(*self.whole.find(split), 0))
        return np.sort(np.concatenate(found))

    def key(self, place: np.ndarray, block: np.ndarray, unchanged: int) -> np.ndarray:
        bins = (place - self.offset[block] >> self.shift[self.item[block]]) + (1 << 24)
        return (bins * len(self.item) + block) * 2 + unchanged

    def segment_places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = self.hits(text)
        keys = keys[np.append(keys[1:] >> 1 != keys[:-1] >> 1, True)[:len(keys)]]  # the best of each bin and block
        bins, block = np.divmod(keys >> 1, len(self.item))
        group = bins * len(self.need) + self.item[block]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        if not len(first):
            return first, first, first
        group, score = group[first], np.add.reduceat(1 + (keys & 1), first)
        after = np.minimum(np.searchsorted(group, group + len(self.need)), len(group) - 1)
        before = np.minimum(np.searchsorted(group, group - len(self.need)), len(group) - 1)
        beside = np.maximum(np.where(group[after] == group + len(self.need), score[after], 0),
                            np.where(group[before] == group - len(self.need), score[before], 0))
        bins, item = np.divmod(group, len(self.need))
        likely = score + beside >= self.need[item]
        item, start = item[likely], bins[likely] - (1 << 24) << self.shift[item[likely]]
        width = 1 << self.shift[item]
        return start - width, start + 2 * width + self.reach[item], item

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, item) of the parts of the text that may hold an item."""
        overlap, found = int(self.reach.max()) + self.size + 1, []
        text = np.append(text, np.zeros(self.size + 1, np.uint32))
        step = max(SEGMENT, 2 * overlap)
        for first in range(0, len(text), step):
            part = text[first:first + step + overlap]
            if len(part) > self.size:
                begin, end, item = self.segment_places(part)
                found.append((begin + first, end + first, item))
        return tuple(np.concatenate(column) for column in zip(*found))


def likely_places(text: np.ndarray, groups: list[tuple[np.ndarray, SharedBlocks]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``SharedBlocks.places``, over groups of items given with their numbers."""
    found = [(begin, end, numbers[item]) for numbers, blocks in groups for begin, end, item in [blocks.places(text)]]
    return tuple(np.concatenate(column) for column in zip(*found))


def grouped(items: list[np.ndarray], most: np.ndarray) -> list[tuple[np.ndarray, SharedBlocks]] | None:
    """Items with blocks of a size that suits them; None where so many edits are allowed that no block need survive."""
    sizes = np.array([len(item) for item in items])
    size = np.where((sizes >= 64) & (2 * (sizes // LARGE) - most >= 2), LARGE, SMALL)
    if (2 * (sizes // size) - most < 1).any():
        return None
    return [(numbers, SharedBlocks([items[i] for i in numbers], most[numbers], each))
            for each in (LARGE, SMALL) if len(numbers := np.flatnonzero(size == each))]
