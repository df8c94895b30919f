"""Array expressions for recipes and modifier lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_recipe(recipe: Column, exclusions: Column, extras: Column) -> Column:
    """The multiset a line uses: recipe entries not excluded, then every extra.

    Excluding an id the recipe does not hold changes nothing; repeated extras
    and repeated recipe entries are kept.
    """
    kept = F.filter(recipe, lambda x: ~F.array_contains(exclusions, x))
    return F.concat(kept, extras)


def has_change(exclusions: Column, extras: Column) -> Column:
    """True when a cleaned line excludes or adds at least one ingredient."""
    return (F.size(exclusions) > 0) | (F.size(extras) > 0)
