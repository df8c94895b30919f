"""Parsing expressions against plain-Python statements of the same rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenledger.functions.text import (id_list, is_missing, leading_decimal, leading_whole,
                                          squeeze_spaces, wall_clock)
from kitchenledger.sources.schemas import DISTANCE_TYPE

PIECES = st.sampled_from(["", " ", "  ", "1", "4", "07", "12", "x", "4x", "1.5", "null", "NULL",
                          " Null ", "-3", "+2", "99999999999999999999", "km", " km", "KM",
                          "mins", " minute", ".5", "0", "\t3"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join),
                  st.lists(PIECES, max_size=6).map(",".join))


def missing(text):
    return text is None or text.strip(" ").lower() in ("", "null")


def ids(text):
    if text is None:
        return []
    out = []
    for piece in text.split(","):
        piece = piece.strip(" ")
        if re.fullmatch(r"[0-9]+", piece) and int(piece) < 2 ** 63:
            out.append(int(piece))
    return out


def first_decimal(text):
    m = re.match(r"[0-9]+(\.[0-9]+)?", (text or "").strip(" "))
    if not m:
        return None
    value = Decimal(m.group(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if value < Decimal("10000000") else None


def first_whole(text):
    m = re.match(r"[0-9]+", (text or "").strip(" "))
    return int(m.group(0)) if m and int(m.group(0)) < 2 ** 31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_text_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_missing("t").alias("m"), id_list("t").alias("ids"),
                     leading_decimal("t", DISTANCE_TYPE).alias("d"),
                     leading_whole("t").alias("w"), squeeze_spaces("t").alias("s")).collect()
    for text, row in zip(texts, rows):
        assert row.m == missing(text), text
        assert row.ids == ids(text), text
        assert row.d == first_decimal(text), text
        assert row.w == first_whole(text), text
        expected = None if text is None else re.sub(r"\s+", " ", text).strip(" ").lower()
        assert row.s == expected, text


def test_wall_clock_rules(spark):
    cases = [("2022-01-01 10:11:12", dt.datetime(2022, 1, 1, 10, 11, 12)),
             ("  2022-01-01 10:11:12 ", dt.datetime(2022, 1, 1, 10, 11, 12)),
             ("2022-02-30 10:11:12", None), ("2022-1-1 10:11:12", None),
             ("2022-01-01T10:11:12", None), ("null", None), ("", None), (None, None),
             ("2022-01-01", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got == [want for _, want in cases]
