"""Helpers shared by the text operators: words, and columns computed on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A word is a run of characters other than the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of a text, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the columns that an operator is about to add, whatever their case."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` at most."""
    start = 0
    if batch.num_rows:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        filled = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        while start < batch.num_rows:
            before = filled[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(filled, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """An Arrow list column from the flat values and the length of each row."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def add_columns(df: DataFrame, column: str, added: StructType,
                compute: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None, max_bytes: int = 8 << 20) -> DataFrame:
    """Add columns computed from one text column, about ``max_bytes`` of text at a time.

    ``compute`` maps a text array to one array for each field of ``added``.
    Columns of ``df`` that have the name of an added one are replaced; ``keep``
    names the columns to carry along, all by default.
    """
    names = [field.name for field in added]
    carried = without(df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df, names)
    places = [f"c{i}" for i in range(len(carried.columns))]  # any name may come with the columns, dots included
    source = "computed_from"
    given = df.select(*[F.col(f"`{c}`") for c in carried.columns], F.col(column)).toDF(*places, source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source, max_bytes):
                kept = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    kept + compute(part.column(part.num_columns - 1)), places + names)

    fields = [StructField(place, f.dataType, True) for place, f in zip(places, carried.schema)] + list(added)
    return given.mapInArrow(run, StructType(fields)).toDF(*carried.columns, *names)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of an array of texts in one run, and the length of each text; null texts are empty."""
    rows = [text or "" for text in texts.to_pylist()]
    flat = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.fromiter(map(len, rows), np.int64, len(rows))
