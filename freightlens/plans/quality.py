"""Data-quality jobs that validate the source and the pivot.

Each lists all violations, or returns one summary row with zeros over an
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.operators import quality
from freightlens.operators.enrich import attach_product_group
from freightlens.plans.base import (
    CURRENT_CTE, IN_SCOPE_CTE, classified, current, items, items_cte, lookups, scoped, with_ctes,
)
from freightlens.sources.tables import read_table

KEY = list(config.ITEM_KEY)


def costed_outbound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current costed outbound charges of all quarters."""
    return current(spark, source_dir).filter(
        (F.col("costed_flag") == config.COSTED) & (F.col("direction") == "OB"))


def line_haul_carrier_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costed outbound items whose line-haul legs use more than one carrier."""
    rows = costed_outbound(spark, source_dir).filter(F.col("leg_type").isin(*config.LEG_LINE_HAUL))
    label = F.concat(F.col("leg_type"), F.lit(":"), F.col("carrier"))
    return quality.find_conflicts(rows, list(config.DELIVERY_ITEM), "carrier", "carrier_count",
                                  label=label, label_name="legs")


def accrual_weight_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Costed outbound items whose charge rows disagree on the accrual weight."""
    return quality.find_conflicts(costed_outbound(spark, source_dir), list(config.DELIVERY_ITEM),
                                  "accrual_kg", "weight_count")


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with no ship-point type, shipment mode or channel, with the item total."""
    return count_unclassified(classified(spark, source_dir))


def count_unclassified(classified_items: DataFrame) -> DataFrame:
    return quality.null_audit(classified_items, {
        "null_ship_point_type": "ship_point_type",
        "null_shipment_mode": "shipment_mode",
        "null_channel": "channel",
    })


def cost_additivity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose leg-bucket accrued costs miss the all-leg total by more than a cent."""
    return count_uneven_costs(items(spark, source_dir, ["accrual_usd_sg", "accrual_usd_lh", "accrual_usd_fl",
                                                        "accrual_usd_total"]))


def count_uneven_costs(item_costs: DataFrame) -> DataFrame:
    return quality.check_additive(item_costs, ["accrual_usd_sg", "accrual_usd_lh", "accrual_usd_fl"],
                                  "accrual_usd_total", config.COST_TOLERANCE)


def duplicate_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery items present under more than one product."""
    item_keys = scoped(spark, source_dir).select(*KEY).distinct()
    return quality.find_duplicates(item_keys, list(config.DELIVERY_ITEM))


def quantity_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose reporting-flagged quantity differs from their maximum quantity."""
    return quality.audit_quantity(scoped(spark, source_dir), KEY)


def lookup_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup keys listed more than once, which would multiply report measures."""
    def shown(c: str):
        return F.coalesce(F.col(c), F.lit("NULL"))

    keyed = [
        ("carriers", read_table(spark, source_dir, "carriers"), shown("carrier")),
        ("programs", read_table(spark, source_dir, "programs"), shown("product_group")),
        ("countries", read_table(spark, source_dir, "countries"), shown("country")),
        ("origins", read_table(spark, source_dir, "origins").filter(F.col("source_city").isNotNull()),
         F.concat_ws("|", shown("source_city"), shown("ship_point_type"))),
        ("group_defs", read_table(spark, source_dir, "group_defs"), shown("group_code")),
        ("proxies", read_table(spark, source_dir, "proxies"),
         F.concat_ws("|", shown("from_country"), shown("to_country"))),
    ]
    found = None
    for name, df, key in keyed:
        dup = quality.find_duplicates(df.select(F.lit(name).alias("lookup"), key.alias("key_value")),
                                      ["lookup", "key_value"])
        found = dup if found is None else found.unionByName(dup)
    return found


def unmapped_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope lookup keys the lookups do not map, with item counts and units.

    Destination countries missing from ``countries``, product groups missing
    from ``programs`` (unclassified items aside) and (city, ship-point type)
    pairs missing from ``origins`` (NULL types equal ``'NULL'``; items with no
    city aside). ``key_value`` joins key parts with ``|``, NULL as ``'NULL'``.
    One pass: each item row is flagged by three left joins with the distinct
    lookup keys, then exploded into one entry per unmapped lookup.
    """
    lk = lookups(spark, source_dir)
    base = attach_product_group(classified(spark, source_dir), lk.groups)

    def shown(c):
        return F.coalesce(F.col(c), F.lit("NULL"))

    def flag(rows, name, dim, left_keys, dim_keys):
        keyed = dim.select(*[F.col(k).alias(f"_{name}_{i}") for i, k in enumerate(dim_keys)]).distinct()
        cond = None
        for i, left in enumerate(left_keys):
            c = left == F.col(f"_{name}_{i}")
            cond = c if cond is None else cond & c
        hit = keyed.withColumn(f"_{name}_hit", F.lit(True))
        out = rows.join(hit, cond, "left")
        return out.drop(*[f"_{name}_{i}" for i in range(len(dim_keys))])

    origins = lk.tables["origins"].select("source_city",
                                          F.coalesce("ship_point_type", F.lit("NULL")).alias("spt"))
    flagged = flag(base, "countries", lk.tables["countries"], [F.col("dest_country")], ["country"])
    flagged = flag(flagged, "programs", lk.tables["programs"], [F.col("product_group")], ["product_group"])
    flagged = flag(flagged, "origins", origins, [F.col("source_city"), shown("ship_point_type")],
                   ["source_city", "spt"])
    entry = F.struct
    entries = F.array(
        F.when(F.col("_countries_hit").isNull(),
               entry(F.lit("countries").alias("lookup"), shown("dest_country").alias("key_value"))),
        F.when(F.col("_programs_hit").isNull() & F.col("product_group").isNotNull(),
               entry(F.lit("programs").alias("lookup"), F.col("product_group").alias("key_value"))),
        F.when(F.col("_origins_hit").isNull() & F.col("source_city").isNotNull(),
               entry(F.lit("origins").alias("lookup"),
                     F.concat_ws("|", F.col("source_city"), shown("ship_point_type")).alias("key_value"))),
    )
    # An item in several product groups has a row for each, but counts once per key.
    missing = flagged.select(*config.ITEM_KEY, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"),
                             "units").distinct()
    return missing.groupBy("_e.lookup", "_e.key_value").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"))


# Ship-point code patterns, first match wins (codes compared as stored).
SHIP_POINT_PATTERNS = (
    ("V_PREFIX", r"^V"),
    ("HUB_CODE", r"^[A-Za-z]{2}[0-9]{2}\z"),
    ("NUMERIC", r"^[0-9]+\z"),
    ("MIT", r"^MIT"),
)


def unclassified_ship_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items with no ship-point type, broken down by ship-point code pattern."""
    gaps = classified(spark, source_dir).filter(F.col("ship_point_type").isNull())
    labelled = gaps.withColumn("pattern", quality.pattern_label("ship_point", SHIP_POINT_PATTERNS))
    return labelled.groupBy("pattern", "ship_point").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.sum("units"), F.lit(0).cast("long")).alias("units"))


_COSTED_OUTBOUND_CTE = CURRENT_CTE.rstrip() + """,
costed_outbound AS (SELECT * FROM current_charges WHERE costed_flag = 'Y' AND direction = 'OB')"""

LINE_HAUL_CARRIER_CONFLICTS_SQL = with_ctes(_COSTED_OUTBOUND_CTE) + """
SELECT delivery_id, item_nr, count(DISTINCT carrier) AS carrier_count,
       string_agg(DISTINCT leg_type || ':' || carrier, '; ' ORDER BY leg_type || ':' || carrier) AS legs
FROM costed_outbound WHERE leg_type IN ('LH1', 'LH2', 'LH3')
GROUP BY delivery_id, item_nr HAVING count(DISTINCT carrier) > 1"""

ACCRUAL_WEIGHT_CONFLICTS_SQL = with_ctes(_COSTED_OUTBOUND_CTE) + """
SELECT delivery_id, item_nr, count(DISTINCT accrual_kg) AS weight_count
FROM costed_outbound GROUP BY delivery_id, item_nr HAVING count(DISTINCT accrual_kg) > 1"""


COST_ADDITIVITY_CHECK_SQL = with_ctes(IN_SCOPE_CTE, items_cte()) + """
SELECT count(*) AS total_items,
       count(*) FILTER (WHERE abs(accrual_usd_sg + accrual_usd_lh + accrual_usd_fl - accrual_usd_total)
                              > 0.01) AS mismatches
FROM items"""

DUPLICATE_ITEM_KEYS_SQL = with_ctes(IN_SCOPE_CTE) + """
SELECT delivery_id, item_nr, count(*) AS row_count
FROM (SELECT DISTINCT delivery_id, item_nr, product_id FROM in_scope)
GROUP BY delivery_id, item_nr HAVING count(*) > 1"""

QUANTITY_FLAG_AUDIT_SQL = with_ctes(IN_SCOPE_CTE) + """
SELECT * FROM (
    SELECT delivery_id, item_nr, product_id, max(quantity) AS max_quantity,
           coalesce(sum(quantity) FILTER (WHERE reporting_flag = 'Y'), 0) AS flagged_quantity
    FROM in_scope GROUP BY delivery_id, item_nr, product_id)
WHERE max_quantity IS NULL OR max_quantity <> flagged_quantity"""

LOOKUP_KEY_DUPLICATES_SQL = """
SELECT lookup, key_value, count(*) AS row_count FROM (
    SELECT 'carriers' AS lookup, coalesce(carrier, 'NULL') AS key_value FROM carriers
    UNION ALL SELECT 'programs', coalesce(product_group, 'NULL') FROM programs
    UNION ALL SELECT 'countries', coalesce(country, 'NULL') FROM countries
    UNION ALL SELECT 'origins', source_city || '|' || coalesce(ship_point_type, 'NULL')
              FROM origins WHERE source_city IS NOT NULL
    UNION ALL SELECT 'group_defs', coalesce(group_code, 'NULL') FROM group_defs
    UNION ALL SELECT 'proxies', coalesce(from_country, 'NULL') || '|' || coalesce(to_country, 'NULL')
              FROM proxies)
GROUP BY lookup, key_value HAVING count(*) > 1"""
