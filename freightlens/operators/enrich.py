"""Lookup enrichment of pivoted items.

Every lookup is a left join, so unmatched items stay with NULLs, and join
semantics hold: a key listed k times multiplies the item k times. No join is
hinted: Spark broadcasts a lookup whose files are small, and one that is
computed first, like the product hierarchy, as soon as its measured size proves
small. Larger ones are joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens import config
from freightlens.functions.columns import null_safe_key


def lookup(items: DataFrame, dim: DataFrame, on: Sequence[tuple[Column | str, str]],
           columns: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` to ``items``, adding ``columns`` (dim name -> new name).

    ``on`` pairs an item-side key (name or expression) with a dim column.
    """
    tag = "_".join(columns)
    renamed = {k: f"_{tag}_key_{i}" for i, (_, k) in enumerate(on)}
    picked = dim.select(*[F.col(k).alias(v) for k, v in renamed.items()],
                        *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = None
    for left, right in on:
        left_col = F.col(left) if isinstance(left, str) else left
        c = left_col == F.col(renamed[right])
        cond = c if cond is None else cond & c
    # The dim's key columns stay as uniquely named extras; callers select what
    # they need and Catalyst prunes the rest.
    return items.join(picked, cond, "left")


def flag_membership(items: DataFrame, dim: DataFrame, item_col: str, dim_col: str,
                    name: str) -> DataFrame:
    """Add ``name`` = 1 when the dim lists ``item_col``, else 0, with join semantics.

    A value listed twice gives the item twice, as a left join does.
    """
    picked = dim.select(F.col(dim_col).alias(f"_{name}_member"), F.lit(1).alias(name))
    joined = items.join(picked, F.col(item_col) == F.col(f"_{name}_member"), "left")
    return joined.fillna(0, subset=[name])


def is_listed(items: DataFrame, dim: DataFrame, item_col: str, dim_col: str,
              name: str) -> DataFrame:
    """Add boolean ``name``: the dim lists ``item_col``. Repeats in the dim count once."""
    listed = dim.select(F.col(dim_col).alias("_member")).distinct().withColumn("_hit", F.lit(True))
    joined = items.join(listed, F.col(item_col) == F.col("_member"), "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_member", "_hit")


def attach_product_group(items: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup(items, groups, [("product_id", "product_id")], {"product_group": "product_group"})


def attach_program(items: DataFrame, programs: DataFrame) -> DataFrame:
    return lookup(items, programs, [("product_group", "product_group")],
                  {"program_code": "program_code"})


def attach_country(items: DataFrame, countries: DataFrame) -> DataFrame:
    return lookup(items, countries, [("dest_country", "country")],
                  {"forecast_country": "forecast_country", "forecast_dc": "forecast_dc"})


def attach_origin(items: DataFrame, origins: DataFrame) -> DataFrame:
    """Forecast origin on (city, ship-point type).

    NULL types match each other and the text ``'NULL'``; NULL cities never match.
    """
    dim = origins.select("source_city", null_safe_key("ship_point_type").alias("_spt_key"),
                         "forecast_origin")
    return lookup(items, dim, [("source_city", "source_city"),
                               (null_safe_key("ship_point_type"), "_spt_key")],
                  {"forecast_origin": "forecast_origin"})


def attach_known_carrier(items: DataFrame, carriers: DataFrame) -> DataFrame:
    return flag_membership(items, carriers, "carrier_sg", "carrier", "known_carrier_flag")


def enrich_items(items: DataFrame, groups: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """All five enrichments: group, program, country, origin and known carrier.

    ``items`` must carry the cleaned dimensions, ``carrier_sg`` and
    ``ship_point_type``; ``groups`` is the flattened product hierarchy.
    """
    out = attach_product_group(items, groups)
    out = attach_program(out, lookups["programs"])
    out = attach_country(out, lookups["countries"])
    out = attach_origin(out, lookups["origins"])
    return attach_known_carrier(out, lookups["carriers"])


def exclude_groups(items: DataFrame, names: Sequence[str] = config.EXCLUDED_GROUPS,
                   ignore_case: bool = False, column: str = "product_group") -> DataFrame:
    """Drop items of the named product groups; unclassified (NULL) items stay.

    By default names compare exactly. Product groups are upper-cased, so a
    mixed-case name removes nothing unless ``ignore_case`` is set.
    """
    c = F.coalesce(F.col(column), F.lit(""))
    if ignore_case:
        return items.filter(~F.upper(c).isin(*[n.upper() for n in names]))
    return items.filter(~c.isin(*names))
