"""Column expressions that apply brand group rules by ``brand_ds``, so that one query plan covers all groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from fibreledger.config import BrandGroup
from fibreledger.functions.measures import first_matching_label
from fibreledger.functions.text import is_in


def is_in_brand_groups(groups: Iterable[BrandGroup]) -> Column:
    """Check whether the row's brand exactly matches a brand in one of the groups."""
    return is_in("brand_ds", (brand for group in groups for brand in group.brands))


def brand_group(groups: Iterable[BrandGroup]) -> Column:
    """Return the name of the row's brand group, or null if no group contains its brand."""
    return first_matching_label(
        {group.name: is_in_brand_groups([group]) for group in groups}
    )
