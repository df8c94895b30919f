"""Drop lines that repeat across documents: menus, notices and other boilerplate.

An index of line hashes is built batch by batch, documents with the largest ids
first. Each batch is anti-joined with the runs of earlier ones, so lines already
known to repeat are not counted again, and what is left becomes a sorted run of
its own. Whenever a level holds ``fanout`` runs they are merged into one run of
the next level, so a batch meets few runs however many came before it.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.batches import without
from kitchenledger.llm.quality_rules import let
from kitchenledger.session import checkpoint_path

KEY = ["h", "g"]
BLANKS = " \t\n\x0b\x0c\r"
ADDED = ["n_lines", "n_dropped", "kept_text"]


class LineRuns:
    """Sorted runs of line hashes on levels; one row per line with its documents and the largest id.

    A line counts as repeated from ``least`` documents on. Batches are to be added
    in falling order of ids: then the id of a repeated line is final. Runs are
    Parquet folders under ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = 3, fanout: int = 4):
        self.spark, self.folder, self.least, self.fanout = spark, folder, least, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def store(self, rows: DataFrame, level: int) -> None:
        """Write a run to a level; a level that is full becomes one run of the next."""
        path = f"{self.folder}/level-{level}-{uuid.uuid4().hex}"
        rows.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(self.spark.read.schema(rows.schema).parquet(path))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self.store(merged(runs), level + 1)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of rows ``doc_id``, ``h``, ``g``, without the lines that the runs know to repeat."""
        fresh = lines.groupBy(*KEY).agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("last"))
        if self.runs():
            known = reduce(DataFrame.unionByName, [run.where(F.col("n") >= self.least).select(*KEY) for run in self.runs()])
            fresh = fresh.join(known, KEY, "left_anti")
        self.store(fresh, 0)

    def repeated(self) -> DataFrame:
        """The lines found in ``least`` documents or more, with the largest id that holds each."""
        return merged(self.runs()).where(F.col("n") >= self.least).select(*KEY, "last")


def merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of ``min_chars`` or more: its document, text hash, place and two hashes of its key."""
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("of_text"), F.posexplode(F.split(lowered, "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.where(F.length(key) >= min_chars).select(
        "doc_id", "of_text", "pos", F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


def in_batches(lines: DataFrame, ids: DataFrame, batches: int, path: str) -> tuple[DataFrame, list[DataFrame]]:
    """Write lines to ``path`` by range of ids; return all of them, and each range, largest ids first."""
    shares = [(i + 1) / batches for i in range(batches - 1)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares or [0.5], 1000)).first()[0] or []
    batch = reduce(lambda n, cut: n + (F.coalesce("doc_id", F.lit(cut)) > cut).cast("int"), cuts[:batches - 1], F.lit(0))
    schema = lines.withColumn("batch", batch).schema
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    stored = lines.sparkSession.read.schema(schema).parquet(path)
    return stored, [stored.where(F.col("batch") == i) for i in reversed(range(batches))]


def with_last(lines: DataFrame, repeated: DataFrame, heavy: int = 1000) -> DataFrame:
    """Join lines with the repeated ones.

    The ``heavy`` most frequent lines are broadcast, so no task gets all the
    documents of one line; each other line has about a thousandth of all rows at most.
    """
    top = lines.agg(F.expr(f"approx_top_k(h, {heavy})").alias("top")).select(F.inline("top")).select(
        F.col("item").alias("h")).checkpoint()  # another run of the sketch may choose others
    often = repeated.join(F.broadcast(top), "h", "left_semi").checkpoint()
    return (lines.join(F.broadcast(often), KEY)
            .unionByName(lines.join(F.broadcast(top), "h", "left_anti").join(repeated, KEY)))


def left_over(lines: Column, gone: Column) -> Column:
    """The lines without those at the places ``gone``, which are sorted."""
    def pieces(both: Column) -> Column:
        return F.flatten(F.transform(both["ends"], lambda end, i: let(
            F.coalesce(F.get(both["ends"], i - 1), F.lit(-1)),
            lambda before: F.slice(both["lines"], before + 2, end - before - 1))))

    return let(F.struct(lines.alias("lines"), F.concat(gone, F.array(F.size(lines))).alias("ends")), pieces)


def drop_repeated_lines(docs: DataFrame, least: int = 3, min_chars: int = 20, batches: int = 8, fanout: int = 4) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``: the text without lines that repeat across documents.

    Lines are compared without white space at their ends and with A-Z in lower
    case. One of ``min_chars`` characters or more that ``least`` documents hold
    stays only in the one with the largest id. A null text is one empty line. Rows
    with the same id are one document, a null id is below all others, and ids are
    whole numbers. Added columns replace columns of the same name.
    """
    spark = docs.sparkSession
    folder = checkpoint_path(spark, f"repeated-lines-{uuid.uuid4().hex}")
    lines, parts = in_batches(line_hashes(docs, min_chars), docs.select("doc_id"), batches, f"{folder}/lines")
    runs = LineRuns(spark, folder, least, fanout)
    for part in parts:
        runs.add(part)
    repeated = runs.repeated().checkpoint()
    gone = with_last(lines, repeated).where(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy(
        F.col("doc_id").alias("__id"), F.col("of_text").alias("__text")).agg(F.sort_array(F.collect_set("pos")).alias("__gone"))
    places = F.coalesce("__gone", F.array().cast("array<int>"))
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = without(docs, ADDED)
    return (kept.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text")), "left")
            .select(*[F.col(f"`{c}`") for c in kept.columns], F.size(split).cast("long").alias("n_lines"),
                    F.size(places).cast("long").alias("n_dropped"),
                    F.when(F.size(places) == 0, F.coalesce("text", F.lit(""))).otherwise(
                        F.array_join(left_over(split, places), "\n")).alias("kept_text")))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many repeat across documents, and a digest of the text left."""
    return drop_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
