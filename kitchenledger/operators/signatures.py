"""Distinct orderings of a menu item, with how many lines hold each.

What an order line uses is a function of its product and its two modifier
lists. Totals over lines are therefore counted once per distinct
``(product_id, exclusions, extras)`` signature and weighted by its lines.

Signatures are taken over the raw text: grouping the raw lines aggregates
partially before the shuffle, and the id lists are parsed once per distinct
text instead of once per line. Two spellings of one list simply form two
signatures with the same parsed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import id_list

SIGNATURE = ["product_id", "exclusions", "extras"]


def signatures(raw_lines: DataFrame, *keys: str) -> DataFrame:
    """Distinct raw signatures (per extra ``keys``) with line counts and parsed id lists.

    Columns: ``keys``, ``product_id``, ``exclusions`` and ``extras`` as raw
    text, ``n_lines``, and ``exclusion_ids`` / ``extra_ids`` as id lists.
    """
    grouped = raw_lines.groupBy(*keys, *SIGNATURE).agg(F.count(F.lit(1)).alias("n_lines"))
    return grouped.withColumns({"exclusion_ids": id_list("exclusions"),
                                "extra_ids": id_list("extras")})
