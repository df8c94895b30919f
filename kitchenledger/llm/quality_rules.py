"""Quality rules whose cut-offs follow each language and source.

Every document gets a few plain measures. A KLL quantile sketch of each
measure is kept per language and source; the sketches merge into one per
language, which holds its sources near it, those with few documents most. A
document is rejected when a measure lies far above what is usual where it comes
from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import without, words

# Each measure with the cut-off that serves languages in which it has no spread.
MEASURES = {"symbol_share": 0.05, "upper_share": 0.4, "dup_line_share": 0.5, "repeat_share": 0.2}
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *MEASURES]
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to an expression that needs it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of eight words found twice or more in the text."""
    hashes = F.when(F.size(tokens) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.sort_array(F.filter(F.transform(p, lambda e, j: F.when(
            F.coalesce(F.get(p, j - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(p, j + 1)["h"] == e["h"], F.lit(False)), e["i"])), F.isnotnull)))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def quality_features(docs: DataFrame) -> DataFrame:
    """Add the counts and measures of each document's whole text; a null text has no words.

    Added columns replace columns of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (without(docs, FEATURES).withColumns({
        "__counted": counted,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "__upper": F.length(F.regexp_replace(text, r"[^A-Z]+", "")),
        "__lines": let(lines, lambda found: F.struct(
            F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup")))})
        .select("*", "__counted.*", F.col("__lines.dup").alias("n_dup_lines"), F.col("__lines.n").alias("__n_lines"))
        .withColumns({
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
            "symbol_share": share("n_symbols", "word_chars"),
            "upper_share": share("__upper", "word_chars"),
            "dup_line_share": share("n_dup_lines", "__n_lines"),
            "repeat_share": share("n_repeat_words", "n_words")})
        .drop("__counted", "__upper", "__lines", "__n_lines"))


def adaptive_cutoffs(features: DataFrame, spread: float = 3.0, enough: int = 200, reach: float = 1.5) -> DataFrame:
    """One row per language and source with the cut-off of each measure.

    The cut-off lies ``spread`` times the distance from the median to the 0.9
    quantile above that quantile, over documents that pass the base rules. That
    of a language is the lower of two: over all its documents, and the median of
    its sources with ``enough`` documents, so one large source of junk cannot
    raise it. The cut-off of a source lies between its language's and its own, the
    nearer to its own the more documents it has (half-way at ``enough``), and at
    most ``reach`` times higher or lower than its language's. Where the median
    equals the 0.9 quantile, a source takes its language's cut-off, and a language
    the fixed one. Null languages and sources are groups of their own.
    """
    def beyond(sketch: str) -> Column:
        median, tail = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.9))
        return F.when(tail > median, tail + spread * (tail - median))

    sketches = features.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_source = sketches.withColumns({f"own_{m}": beyond(m) for m in MEASURES})
    known = lambda m, least: F.when(F.col("n") >= enough, F.coalesce(f"own_{m}", F.lit(least)))
    by_language = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES],
        *[F.percentile_approx(known(m, least), 0.5).alias(f"mid_{m}") for m, least in MEASURES.items()]).select(
        "of_lang", *[F.least(F.coalesce(beyond(f"all_{m}"), F.lit(least)), f"mid_{m}").alias(f"lang_{m}")
                     for m, least in MEASURES.items()])

    def cutoff(measure: str) -> Column:
        usual = F.col(f"lang_{measure}")
        own = usual + (F.coalesce(f"own_{measure}", usual) - usual) * F.col("n") / (F.col("n") + enough)
        return F.greatest(usual / reach, F.least(usual * reach, own)).alias(f"max_{measure}")

    return by_source.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[cutoff(m) for m in MEASURES])


def judge(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: false if a base rule failed or a measure exceeds its cut-off."""
    usual = F.lit(True)
    for measure in MEASURES:
        usual = usual & (F.col(measure) <= F.col(f"max_{measure}"))
    plain = without(features, ["kept"])
    names = [F.col(f"`{c}`") for c in plain.columns]
    return plain.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang"))
                      & F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        *names, (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether a base rule failed, and whether it is kept."""
    measured = quality_features(docs.select("doc_id", "lang", "source", "text")).drop("text").checkpoint()
    return judge(measured, adaptive_cutoffs(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_usual(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass the rules, with their columns as they are."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    features = quality_features(docs.select("lang", "source", "text", F.struct(*columns).alias("__row")))
    cutoffs = adaptive_cutoffs(features.drop("text", "__row").checkpoint())
    return judge(features, cutoffs).where(F.coalesce("kept", F.lit(False))).select("__row.*")
