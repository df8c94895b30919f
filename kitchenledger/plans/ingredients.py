"""Ingredient analyses: recipes, popular modifiers, line labels and stock usage.

Menu tables (products, recipes, ingredients) are short lookup tables. The
line-level functions take the *raw* order lines. Labels look names up in maps
built from the menu tables, so the lines are never shuffled.
Usage totals are counted per distinct raw signature (see
``operators.signatures``) and weighted by how many delivered lines hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchenledger.functions.lists import effective_recipe
from kitchenledger.functions.text import id_list
from kitchenledger.functions.time import period_start
from kitchenledger.operators.cleaning import LINE_COLUMNS, delivered_lines, recipe_lists
from kitchenledger.operators.signatures import SIGNATURE, signatures
from kitchenledger.session import checkpoint_root


def _names(ingredients: DataFrame) -> DataFrame:
    return ingredients.select("ingredient_id", "ingredient_name")


def _sorted_join(entries: Column, label: str) -> Column:
    """Join struct entries sorted by (lower(name), name) on their ``label`` field."""
    return F.array_join(F.transform(F.array_sort(entries), lambda s: s[label]), ", ")


def standard_ingredients(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each recipe's ingredient names, sorted ignoring case, joined with ', '."""
    entries = recipe_lists(recipes).select(
        "product_id", F.explode_outer("ingredient_ids").alias("ingredient_id"))
    named = entries.join(_names(ingredients), "ingredient_id", "left")
    known = F.when(F.col("ingredient_name").isNotNull(),
                   F.struct(F.lower("ingredient_name").alias("k"),
                            F.col("ingredient_name").alias("name")))
    return named.groupBy("product_id").agg(F.collect_list(known).alias("e")) \
        .select("product_id", _sorted_join(F.col("e"), "name").alias("ingredient_list"))


def modifier_counts(raw_lines: DataFrame, column: str) -> DataFrame:
    """Occurrences of each id in one modifier list over all raw lines, repeats included.

    Lines are counted per distinct list text first, so each text is parsed
    once and the counts are weighted sums.
    """
    texts = raw_lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return texts.select("n", F.explode(id_list(column)).alias("ingredient_id")) \
        .groupBy("ingredient_id").agg(F.sum("n").alias("freq"))


def _top_modifier(raw_lines: DataFrame, column: str, k: int = 1) -> DataFrame:
    counts = modifier_counts(raw_lines, column)
    return counts.orderBy(F.col("freq").desc(), F.col("ingredient_id").asc()).limit(k)


def top_extra(raw_lines: DataFrame, k: int = 1) -> DataFrame:
    """Most often added extra over all raw lines; ties to the lowest id."""
    return _top_modifier(raw_lines, "extras", k)


def top_exclusion(raw_lines: DataFrame, k: int = 1) -> DataFrame:
    """Most often excluded ingredient over all raw lines; ties to the lowest id."""
    return _top_modifier(raw_lines, "exclusions", k)


def _lookup(table: DataFrame, key: str, value: str) -> Column:
    """A menu table as one map from key to value; the smallest value if a key repeats."""
    known = table.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    entries = known.groupBy(key).agg(F.min(value).alias(value))
    return entries.agg(F.map_from_entries(F.collect_list(F.struct(key, value)))).scalar()


def _with_menu(raw_lines: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Lines with their id lists, product name and the map of ingredient names."""
    return raw_lines.select(
        *LINE_COLUMNS, id_list("exclusions").alias("excluded"), id_list("extras").alias("added"),
        F.try_element_at(_lookup(products, "product_id", "product_name"),
                         F.col("product_id")).alias("product_name"),
        _lookup(ingredients, "ingredient_id", "ingredient_name").alias("names"))


def line_description(raw_lines: DataFrame, products: DataFrame,
                     ingredients: DataFrame) -> DataFrame:
    """A label per raw line: 'Name - Exclude a, b - Extra c', names in list order."""
    def part(ids: str, title: str) -> Column:
        # array_join leaves out the ids that have no name.
        text = F.array_join(F.transform(ids, lambda i: F.try_element_at("names", i)), ", ")
        named = F.exists(ids, lambda i: F.try_element_at("names", i).isNotNull())
        return F.when(named, F.concat(F.lit(title), text)).otherwise(F.lit(""))

    return _with_menu(raw_lines, products, ingredients).select(*LINE_COLUMNS, F.concat(
        F.col("product_name"), part("excluded", " - Exclude "), part("added", " - Extra ")
    ).alias("description"))


def _effective(sigs: DataFrame, recipes: DataFrame) -> DataFrame:
    """Signatures with the multiset of ingredient ids each one uses."""
    with_recipe = sigs.join(recipe_lists(recipes), "product_id", "left")
    recipe = F.coalesce(F.col("ingredient_ids"), F.array().cast(T.ArrayType(T.LongType())))
    return with_recipe.withColumn("effective",
                                  effective_recipe(recipe, F.col("exclusion_ids"),
                                                   F.col("extra_ids"))) \
        .drop("ingredient_ids")


def _ingredient_texts(lines: DataFrame, products: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                      known: Column) -> DataFrame:
    """Add ``ingredient_list`` to raw lines: ``known`` where it is not null, else worked out."""
    missing = known.isNull()
    recipe = F.try_element_at(_lookup(recipe_lists(recipes), "product_id", "ingredient_ids"), F.col("product_id"))
    # What is worked out here is null, and costs nothing, where the text is known.
    rows = lines.withColumns({
        "names": _lookup(ingredients, "ingredient_id", "ingredient_name"),
        "recipe": F.when(missing, F.coalesce(recipe, F.array().cast(T.ArrayType(T.LongType()))))})
    used = F.when(missing, effective_recipe(F.col("recipe"), id_list("exclusions"), id_list("extras")))
    rows = rows.withColumn("used", used)

    def entry(i: Column) -> Column:
        name = F.try_element_at("names", i)
        n = F.size(F.filter("used", lambda other: other == i))
        label = F.when(n >= 2, F.concat(n.cast("string"), F.lit("x"), name)).otherwise(name)
        return F.struct(F.lower(name).alias("k"), name.alias("name"), label.alias("label"))

    entries = F.filter(F.transform(F.array_distinct("used"), entry), lambda e: e["name"].isNotNull())
    product = F.try_element_at(_lookup(products, "product_id", "product_name"), F.col("product_id"))
    worked_out = F.when(missing, F.concat(product, F.lit(": "), _sorted_join(entries, "label")))
    return rows.withColumn("ingredient_list", F.coalesce(known, worked_out)).drop("names", "recipe", "used")


def line_ingredient_list(raw_lines: DataFrame, products: DataFrame, recipes: DataFrame,
                         ingredients: DataFrame, common: int = 20_000) -> DataFrame:
    """Each raw line's ingredients after its changes, sorted, repeats as 'Nx' prefixes.

    Most lines order an item in one of a few ways. The texts of the ``common``
    most frequent ways are worked out once and broadcast, so lines are neither
    shuffled nor parsed again; the text of any other line is worked out in place.
    """
    checkpoint_root(raw_lines.sparkSession)
    often = raw_lines.groupBy(*SIGNATURE).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), *SIGNATURE).limit(common)
    texts = _ingredient_texts(often, products, recipes, ingredients, F.lit(None).cast("string")).select(
        *[F.col(c).alias(f"of_{c}") for c in SIGNATURE], F.col("ingredient_list").alias("known")).checkpoint()
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SIGNATURE]
    lines = raw_lines.join(F.broadcast(texts), same[0] & same[1] & same[2], "left")
    return _ingredient_texts(lines, products, recipes, ingredients, F.col("known")).select(*LINE_COLUMNS, "ingredient_list")


def _usage(sig_counts: DataFrame, recipes: DataFrame, keys: list[str]) -> DataFrame:
    used = _effective(sig_counts, recipes).select(
        *keys, "n_lines", F.explode("effective").alias("ingredient_id"))
    return used.groupBy(*keys, "ingredient_id").agg(F.sum("n_lines").alias("quantity"))


def ingredient_usage(raw_lines: DataFrame, delivered: DataFrame, recipes: DataFrame,
                     ingredients: DataFrame) -> DataFrame:
    """Units of each ingredient in all delivered lines, most used first."""
    sig_counts = signatures(delivered_lines(raw_lines, delivered))
    usage = _usage(sig_counts, recipes, [])
    return usage.join(_names(ingredients), "ingredient_id", "left") \
        .select("ingredient_id", "ingredient_name", "quantity") \
        .orderBy(F.col("quantity").desc(), F.col("ingredient_id").asc())


def ingredient_usage_weekly(raw_lines: DataFrame, delivered: DataFrame,
                            recipes: DataFrame) -> DataFrame:
    """Units of each ingredient in delivered lines per seven-day period of order time."""
    dated = delivered_lines(raw_lines, delivered) \
        .withColumn("week_start", period_start(F.to_date("order_time")))
    return _usage(signatures(dated, "week_start"), recipes, ["week_start"]) \
        .select("week_start", "ingredient_id", "quantity")
