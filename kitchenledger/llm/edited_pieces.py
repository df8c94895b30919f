"""Find every place where a text comes within some edits of given pieces of up to 64 characters.

Texts are cut into chunks. A chunk is compared with the pieces that share enough
runs of three characters with it, as an edit breaks three runs at most. All pairs
of chunk and piece advance together, a character at a time, by bit-parallel
columns of the edit distance. No place is lost, and memory is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 64
GROUP = 256  # pieces compared at a time
STEP = 32  # places are told apart by steps of so many characters
FRESH = 128  # characters of a chunk that the one before does not have
CHUNKS = 4096  # chunks held at a time
PAIRS = 8192  # pairs that advance together
RUN_BITS = 13


def run_codes(letters: np.ndarray) -> np.ndarray:
    """A number below 2**RUN_BITS for the three characters that begin at each place of the last axis."""
    mixed = (letters + np.uint32(1)) * np.uint32(0x9E3779B1)
    mixed = (mixed[..., :-2] * np.uint32(31) + mixed[..., 1:-1]) * np.uint32(31) + mixed[..., 2:]
    return (mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - RUN_BITS)


class Pieces:
    """A group of pieces with the edits that each may have."""

    def __init__(self, pieces: list[np.ndarray], most: np.ndarray):
        self.most, sizes = most, np.array([len(piece) for piece in pieces])
        flat, owner = np.concatenate(pieces), np.repeat(np.arange(len(pieces)), sizes)
        # Each piece ends at the highest bit; the bits below its start fit any character.
        bit = np.arange(len(flat)) - np.repeat(np.cumsum(sizes), sizes) + PIECE
        self.letters, which = np.unique(flat, return_inverse=True)
        self.used = ~np.uint64(0) << (PIECE - sizes).astype(np.uint64)
        self.fits = np.tile(~self.used, (len(self.letters) + 1, 1))
        np.bitwise_or.at(self.fits, (which, owner), np.uint64(1) << bit.astype(np.uint64))
        self.sizes = sizes
        self.runs = np.concatenate([run_codes(piece) for piece in pieces]).astype(np.intp)
        self.first_run = np.cumsum(sizes - 2) - (sizes - 2)
        self.least = sizes - 2 - 3 * most

    def places(self, chunks: np.ndarray, present: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(chunk, end of step, piece) wherever a piece ends within its edits in that step."""
        shared = np.add.reduceat(present.take(self.runs, axis=1, mode="clip"), self.first_run, axis=1, dtype=np.int32)
        of_chunk, of_piece = np.nonzero(shared >= self.least)
        found = np.minimum(np.searchsorted(self.letters, chunks), len(self.letters) - 1)
        rows = np.where(self.letters[found] == chunks, found, len(self.letters)).T * len(self.sizes)
        for first in range(0, len(of_chunk), PAIRS):
            chunk, piece = of_chunk[first:first + PAIRS], of_piece[first:first + PAIRS]
            for end, hit in self.advance(rows, chunk, piece):
                yield from ((int(chunk[i]), end, int(piece[i])) for i in hit)

    def advance(self, rows: np.ndarray, chunk: np.ndarray, piece: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """End of each step, and the pairs whose piece ended within its edits in it."""
        fits, most = self.fits.ravel(), self.most[piece]
        up, down, score = self.used[piece], np.zeros(len(piece), np.uint64), self.sizes[piece].astype(np.int64)
        diagonal, right_up, right_down = (np.empty_like(up) for _ in range(3))
        best = score.copy()
        for place, row in enumerate(rows, 1):
            equal = fits.take(row.take(chunk, mode="clip") + piece, mode="clip")
            np.bitwise_and(equal, up, out=diagonal)
            diagonal += up
            diagonal ^= up
            diagonal |= equal
            diagonal |= down
            np.bitwise_or(diagonal, up, out=right_up)
            np.invert(right_up, out=right_up)
            right_up |= down
            np.bitwise_and(up, diagonal, out=right_down)
            score -= right_up.view(np.int64) >> 63  # the highest bit as 0 or -1
            score += right_down.view(np.int64) >> 63
            np.minimum(best, score, out=best)
            right_up <<= np.uint64(1)
            right_down <<= np.uint64(1)
            np.bitwise_or(diagonal, right_up, out=up)
            np.invert(up, out=up)
            up |= right_down
            np.bitwise_and(right_up, diagonal, out=down)
            if place % STEP == 0:
                hit = np.flatnonzero(best <= most)
                if len(hit):
                    yield place, hit
                best[:] = 2 * PIECE


def near_places(text: np.ndarray, pieces: list[np.ndarray], most: np.ndarray) -> Iterator[tuple[int, int]]:
    """(end, piece) such that the piece ends, with ``most`` edits or fewer, within the ``STEP`` characters before ``end``.

    Every such place is given. Pieces have 3 to ``PIECE`` characters.
    """
    if not len(text) or not pieces:
        return
    longest = max(len(piece) + edits for piece, edits in zip(pieces, most))
    overlap = -(-int(longest) // STEP) * STEP
    count = -(-len(text) // FRESH)
    padded = np.zeros(overlap + count * FRESH, np.uint32)
    padded[overlap:overlap + len(text)] = text
    chunks = np.lib.stride_tricks.sliding_window_view(padded, overlap + FRESH)[::FRESH]
    for first in range(0, count, CHUNKS):
        part = chunks[first:first + CHUNKS]
        present = np.zeros((len(part), 1 << RUN_BITS), np.bool_)
        present[np.arange(len(part))[:, None], run_codes(part)] = True
        for start in range(0, len(pieces), GROUP):
            group = Pieces(pieces[start:start + GROUP], most[start:start + GROUP])
            for chunk, end, piece in group.places(part, present):
                if end > overlap:  # the chunk before has the others
                    yield (first + chunk) * FRESH + end - overlap, start + piece
