"""A quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney trigram model of all trusted
documents but those that set the cut-offs. Its tables stay spread over the
cluster: in training and in scoring, counts, chances and back-off weights are
joined by n-gram. Documents that the model finds more surprising than nearly all
trusted ones of their language are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.batches import word_hashes

BEGIN, STOP = -1, -2


@dataclass(frozen=True)
class Model:
    """Chances of n-grams by their words, weights left in contexts, and the chance of a new word."""
    p1: DataFrame
    p2: DataFrame
    p3: DataFrame
    left2: DataFrame
    left3: DataFrame
    new: float


def trigrams(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word ``c`` of each text and its end, with the two words before it. Null texts are empty."""
    padded = F.concat(F.array(F.lit(BEGIN), F.lit(BEGIN)).cast("array<long>"), word_hashes(F.col("text")),
                      F.array(F.lit(STOP)).cast("array<long>"))
    words = docs.select(*keep, padded.alias("w"))
    grams = F.transform(F.slice("w", F.lit(3), F.size("w")), lambda c, i: F.struct(
        F.get("w", i).alias("a"), F.get("w", i + 1).alias("b"), c.alias("c")))
    return words.select(*keep, F.inline(grams))


def discounts(grams: DataFrame) -> Column:
    """The modified Kneser-Ney discount of a count, from how many n-grams have counts one to four."""
    n = grams.agg(*[F.sum((F.col("n") == k).cast("long")).alias(f"n{k}") for k in range(1, 5)]).first()
    ones, twos, threes, fours = (n[f"n{k}"] or 0 for k in range(1, 5))
    y = ones / (ones + 2 * twos) if ones + twos else 0.5
    amounts = [min(k, max(0.1, k - (k + 1) * y * above / below)) if below else 0.5
               for k, below, above in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]
    return F.when(F.col("n") == 1, amounts[0]).when(F.col("n") == 2, amounts[1]).otherwise(amounts[2])


def interpolated(grams: DataFrame, context: list[str], lower: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chances of n-grams by count, each mixed with its shorter n-gram's; and the weight left in each context."""
    cut = grams.withColumn("cut", discounts(grams))
    contexts = cut.groupBy(*context).agg(F.sum("n").alias("all"), (F.sum("cut") / F.sum("n")).alias("left"))
    chances = cut.join(contexts, context).join(lower, [*context[1:], "c"]).select(
        *context, "c", ((F.col("n") - F.col("cut")) / F.col("all") + F.col("left") * F.col("p")).alias("p"))
    return chances, contexts.select(*context, "left")


def train(texts: DataFrame) -> Model | None:
    """The model of all texts given; None without any."""
    threes = trigrams(texts, []).groupBy("a", "b", "c").agg(F.count("*").alias("n")).checkpoint()
    twos = threes.groupBy("b", "c").agg(F.count("*").alias("n")).checkpoint()
    ones = twos.groupBy("c").agg(F.count("*").alias("n")).checkpoint()
    total = ones.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    if not total.n:
        return None
    cut = ones.withColumn("cut", discounts(ones))
    spare = cut.agg(F.sum("cut")).first()[0] / total.n / (total.v + 1)
    p1 = cut.select("c", ((F.col("n") - F.col("cut")) / total.n + spare).alias("p"))
    p2, left2 = interpolated(twos, ["b"], p1)
    p3, left3 = interpolated(threes, ["a", "b"], p2)
    return Model(p1, p2, p3, left2, left3, spare)


def log_chances(grams: DataFrame, model: Model) -> DataFrame:
    """log10 of the chance of each distinct word ``c`` after the words ``a`` and ``b``."""
    threes = grams.select("a", "b", "c").distinct()
    lower = (threes.select("b", "c").distinct()
             .join(model.p1.withColumnRenamed("p", "p1"), "c", "left")
             .join(model.left2.withColumnRenamed("left", "left2"), "b", "left")
             .join(model.p2.withColumnRenamed("p", "p2"), ["b", "c"], "left")
             .select("b", "c", F.coalesce("p2", F.coalesce("left2", F.lit(1.0)) * F.coalesce("p1", F.lit(model.new))).alias("low")))
    return (threes.join(lower, ["b", "c"])
            .join(model.left3.withColumnRenamed("left", "left3"), ["a", "b"], "left")
            .join(model.p3.withColumnRenamed("p", "p3"), ["a", "b", "c"], "left")
            .select("a", "b", "c", F.log10(F.coalesce("p3", F.coalesce("left3", F.lit(1.0)) * F.col("low"))).alias("chance")))


def perplexities(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """Add ``log_perplexity``: minus the mean log10 chance of a text's words and its end. Null texts are empty.

    Occurrences travel with one hash for their three words.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("log_perplexity"))
    grams = trigrams(docs.withColumn("__row", F.monotonically_increasing_id()), ["__row", *keep])
    gram = F.xxhash64("a", "b", "c").alias("__gram")
    chances = log_chances(grams, model).select(gram, "chance")
    return (grams.select("__row", *keep, gram).join(chances, "__gram").groupBy("__row", *keep)
            .agg((-F.avg("chance")).alias("log_perplexity")).drop("__row"))


def classify(docs: DataFrame, labels: DataFrame, held_out: float = 0.1, share: float = 0.99) -> DataFrame:
    """Per document: ``log_perplexity``, the cut-off of its language, and whether it is ``kept``.

    Trusted are documents labelled as good and not toxic. All train the model but
    a part of ``held_out``, which sets the cut-offs, as a model finds the texts it
    learned from too likely. The cut-off is the ``share`` quantile over those of
    the language, or over all languages where it has none. Without any trusted
    text everything is kept.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    learnt = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) >= held_out * 1_000_000
    model = train(docs.join(trusted.where(learnt), "doc_id", "left_semi"))
    scored = perplexities(docs, model, ["doc_id", "lang"]).checkpoint()
    usual = scored.join(trusted.where(~learnt), "doc_id", "left_semi")
    by_language = usual.groupBy(F.col("lang").alias("of_lang")).agg(
        F.percentile_approx("log_perplexity", share, 10_000).alias("limit"))
    overall = usual.agg(F.percentile_approx("log_perplexity", share, 10_000)).first()[0]
    limit = F.coalesce("limit", F.lit(overall).cast("double"))
    return scored.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "log_perplexity", limit.alias("cutoff"),
        F.coalesce(F.col("log_perplexity") <= limit, F.lit(True)).alias("kept"))
