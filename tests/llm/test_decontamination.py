"""Benchmark items in edited copies, made up for the tests, against a plain edit distance."""

import random

import numpy as np
import pytest

from kitchenledger.llm import decontamination, edited_pieces, shared_blocks
from kitchenledger.llm.jobs import ready

WORDS = "the cat sat on a mat while seven small birds sang old songs near that cold river every night".split()
LETTERS = "abcdefghijklmnopqrstuvwxyz "


def prose(draw, size):
    text = " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) + draw.choice(LETTERS) for _ in range(size))
    return text[:size]


def spread(text, every, draw):
    """One letter in ``every`` replaced, evenly spread."""
    return "".join(draw.choice("QXZJ") if i % every == every // 2 else c for i, c in enumerate(text))


def edited(text, edits, draw):
    """``edits`` letters replaced, inserted or deleted anywhere."""
    for _ in range(edits):
        at = draw.randrange(len(text))
        text = text[:at] + draw.choice(["", "Q", "Q" + text[at]]) + text[at + 1:]
    return text


@pytest.mark.parametrize("size,change,least", [
    (200, lambda t, d: spread(t, 10, d), 1.0), (90, lambda t, d: spread(t, 10, d), 0.9),
    (200, lambda t, d: spread(t, 5, d), 1.0), (90, lambda t, d: spread(t, 5, d), 1.0), (32, lambda t, d: edited(t, 6, d), 1.0),
    (300, lambda t, d: edited(t, 60, d), 1.0), (200, lambda t, d: edited(t, 30, d), 0.9), (40, lambda t, d: edited(t, 4, d), 0.9),
    (12, lambda t, d: t, 1.0), (17, lambda t, d: t, 1.0), (5, lambda t, d: t, 1.0),
    (18, lambda t, d: edited(t, 3, d), 1.0), (25, lambda t, d: edited(t, 5, d), 1.0)])
def test_copies_within_the_limit_are_found(spark, size, change, least):
    ready(spark)
    draw = random.Random(size)
    items = [(i, prose(draw, size)) for i in range(60)]
    texts = [(i, prose(draw, draw.randint(0, 90)) + change(item, draw) + prose(draw, draw.randint(0, 90))) for i, item in items]
    leaks = decontamination.leaked_items(spark.createDataFrame([*texts, (99, None)], "doc_id long, text string"),
                                         spark.createDataFrame([*items, (98, None), (97, "")], "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id): r.similarity for r in leaks.collect()}
    assert sum((i, i) in pairs for i, _ in items) >= least * len(items)
    for (doc, item), like in pairs.items():
        assert like >= 0.8 - 1e-9 and decontamination.edits_within(items[item][1], texts[doc][1]) <= 0.2 * size + 1e-9


def test_edit_distance_to_any_part():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item):
            last, row = row, [i + 1]
            for j, y in enumerate(text):
                row.append(min(row[-1] + 1, last[j + 1] + 1, last[j] + (x != y)))
        return min(row)

    draw = random.Random(5)
    for _ in range(300):
        item, text = ("".join(draw.choices("ab ", k=draw.randint(1, 12))) for _ in range(2))
        assert decontamination.edits_within(item, text) == plain(item, text)


def test_one_very_long_item_needs_little_memory():
    draw = random.Random(1)
    items = [(0, prose(draw, 30_000)), *[(i, prose(draw, 100)) for i in range(1, 2000)]]
    sizes = decontamination.Benchmark(items, decontamination.Plan(walks=1, tables=2), 0.8).sizes
    assert max(3 * int(sizes[b].max()) * len(b) for b in decontamination.blocks(sizes)) <= decontamination.CELLS


def test_kept_documents_are_unchanged(spark):
    docs = spark.createDataFrame([(1, "short text", "mine", 5), (2, None, None, 6), (3, "x " + "leaked passage of words", "y", 7)],
                                 "doc_id long, text string, leaks string, `a.b` int")
    items = spark.createDataFrame([(1, "leaked passage of words")], "item_id long, text string")
    kept = decontamination.drop_leaks(docs, items)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [(1, "short text", "mine", 5), (2, None, None, 6)]


def test_every_place_of_an_edited_piece_is_found():
    def plain(piece, text, most):
        row, ends = list(range(len(piece) + 1)), set()
        for end, x in enumerate(text, 1):
            last, row = row, [0]
            for i, y in enumerate(piece):
                row.append(min(row[-1] + 1, last[i + 1] + 1, last[i] + (x != y)))
            if row[-1] <= most:
                ends.add(-(-end // edited_pieces.STEP) * edited_pieces.STEP)
        return ends

    draw = random.Random(3)
    for size in (0, 1, 40, 500, 1500):
        text, *cut = ("".join(draw.choices("abcd ", k=k)) for k in (size, 3, 20, 33, 64))
        most = [len(piece) * 3 // 10 for piece in cut]
        letters = [np.array([*map(ord, given)], np.uint32) for given in (text, *cut)]
        found = set(edited_pieces.near_places(letters[0], letters[1:], np.array(most)))
        assert found == {(end, i) for i, piece in enumerate(cut) for end in plain(piece, text, most[i])}


def test_every_copy_within_the_limit_lies_in_a_likely_place():
    draw = random.Random(4)
    for size in (32, 39, 47, 63, 64, 87, 95, 200, 345):
        items = [prose(draw, size) for _ in range(12)]
        letters = [np.array([*map(ord, item)], np.uint32) for item in items]
        groups = shared_blocks.grouped(letters, np.full(len(items), size // 5))
        text, copies = prose(draw, 3000), []
        for i, item in enumerate(items * 4):
            whole = size // 5 * 5
            change = edited(item, size // 5, draw) if i % 2 else spread(item[:whole], 5, draw) + item[whole:]
            copies.append((i % len(items), len(text), len(text) + len(change)))
            text += change + prose(draw, draw.randint(0, 900))
        places = [*zip(*shared_blocks.likely_places(np.array([*map(ord, text)], np.uint32), groups))]
        for item, begin, end in copies:
            assert any(i == item and a <= begin and end <= b for a, b, i in places)


def test_unrelated_text_holds_no_likely_place():
    draw = random.Random(6)
    letters = [np.array([ord(draw.choice(LETTERS)) for _ in range(size)], np.uint32) for size in [200] * 50 + [100_000]]
    groups = shared_blocks.grouped(letters[:50], np.full(50, 40))
    assert not len(shared_blocks.likely_places(letters[50], groups)[0])
