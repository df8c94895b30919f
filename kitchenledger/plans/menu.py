"""Menu maintenance: adding an item whose recipe holds every ingredient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchenledger.sources.catalog import append_table, ensure_table, qualified
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.schemas import PRODUCTS, RECIPES

NEW_PRODUCT_ID = 25
NEW_PRODUCT_NAME = "Supreme"


def _catalog_copy(spark: SparkSession, name: str, schema: T.StructType, source: DataFrame,
                  database: str) -> DataFrame:
    """The catalog table ``name``, first filled from ``source`` where it is empty."""
    ensure_table(spark, name, schema, database)
    if spark.table(qualified(name, database)).isEmpty():
        append_table(source.select(*schema.names), name, database)
    return spark.table(qualified(name, database))


def add_product(products: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                database: str, product_id: int = NEW_PRODUCT_ID,
                product_name: str = NEW_PRODUCT_NAME) -> DataFrame:
    """Append ``product_id`` with a recipe of every ingredient unless it already exists.

    The recipe row is appended before the product row and each append skips
    an id already present, so a run stopped between the two appends is
    completed by the next run and no run adds a second row. Returns the
    product's row with its stored name and recipe text.
    """
    spark = products.sparkSession
    menu = _catalog_copy(spark, "products", PRODUCTS, products, database)
    book = _catalog_copy(spark, "recipes", RECIPES, recipes, database)
    candidate = spark.createDataFrame([(product_id, product_name)], PRODUCTS)
    is_new = candidate.join(menu.select("product_id"), "product_id", "left_anti")
    # One recipe text listing the menu's ingredients; the ingredient table is menu-sized.
    every_ingredient = ingredients.agg(F.array_join(
        F.array_sort(F.collect_set("ingredient_id")).cast("array<string>"), ", ").alias("toppings"))
    recipe = is_new.select("product_id") \
        .join(book.select("product_id"), "product_id", "left_anti") \
        .select("product_id", every_ingredient.scalar().alias("toppings"))
    # Decide both appends from the tables as they stand, before either is written.
    checkpoint_root(spark)
    new_product = is_new.checkpoint()
    new_recipe = recipe.checkpoint()
    append_table(new_recipe, "recipes", database)
    append_table(new_product, "products", database)
    menu = spark.table(qualified("products", database))
    book = spark.table(qualified("recipes", database))
    return menu.filter(F.col("product_id") == product_id) \
        .join(book, "product_id", "left") \
        .select("product_id", "product_name", "toppings")
