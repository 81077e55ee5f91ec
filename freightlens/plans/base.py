"""Shared stages of the freight jobs, from the source folder to classified items.

Each job starts from the same chain: read charges, keep the current version
of each charge, apply the report scope, pivot to items and classify them.
The chain is declared once here and Catalyst prunes what a job does not use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens import config
from freightlens.operators.current import current_charges
from freightlens.operators.enrich import enrich_items
from freightlens.operators.hierarchy import legacy_product_groups, product_groups
from freightlens.operators.pivot import pivot_items
from freightlens.operators.rules import classify_mix, classify_routes, classify_ship_points
from freightlens.operators.scope import in_scope
from freightlens.schemas import CHARGES_NAMES, CHARGES_SCHEMA
from freightlens.session import run_dir
from freightlens.sources.tables import load_charges, read_table


# Session setting naming a materialised current-charge table (as written by the
# current_charges job). When set, jobs read it instead of merging the load log.
CURRENT_TABLE_SETTING = "freightlens.current_charges_path"

# Session setting naming the folder of a streaming job that keeps the current
# table up to date by upsert (as stream_current_charges does).
CURRENT_STREAM_SETTING = "freightlens.current_stream_path"

# Session setting that makes the merge keep the same row among rows loaded at
# the same time on every run ("true"), at the cost of reading every column.
DETERMINISTIC_SETTING = "freightlens.deterministic_ties"

# Session setting that shuffles charges by item before merging their versions ("true"),
# so that the pivot needs no shuffle of its own. Repeated loads then travel too,
# so leave it off where one charge may be loaded very many times.
BY_ITEM_SETTING = "freightlens.merge_by_item"

# Partition column of the materialised current table: the scope filter on it
# becomes partition pruning. A text column would lose its empty values here.
CURRENT_PARTITION = "rolling_quarter"


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current charges: a maintained current table if the session names one, else merged now."""
    path = spark.conf.get(CURRENT_TABLE_SETTING, None)
    if path:
        return read_current(spark, path, source_dir)
    stream_root = spark.conf.get(CURRENT_STREAM_SETTING, None)
    if stream_root:
        from freightlens.streaming.current import streamed_charges

        return streamed_charges(spark, stream_root)
    deterministic = spark.conf.get(DETERMINISTIC_SETTING, "false").lower() == "true"
    loaded = load_charges(spark, source_dir)
    if spark.conf.get(BY_ITEM_SETTING, "false").lower() == "true":
        loaded = loaded.repartition(*config.ITEM_KEY)
    return current_charges(loaded, deterministic=deterministic)


def write_current(spark: SparkSession, source_dir: str, gather: bool = True) -> str:
    """Write the current charges of ``source_dir`` to a new folder and return it.

    The folder also names its source, so that no job reads it for another one.
    Rows are gathered by partition first, which keeps files few and evenly sized. Each
    file is sorted by delivery and has a Bloom filter of its deliveries, so a search for
    one of them skips most files and all but a few pages of the others. Without ``gather``
    rows are written as they leave the merge, which saves shuffling all of them once more
    for a table that is only read whole a few times.
    """
    path = run_dir(spark, "current_charges")
    rows = current(spark, source_dir).select(*CHARGES_NAMES)
    if gather:
        (rows.hint("rebalance", F.col(CURRENT_PARTITION)).sortWithinPartitions(CURRENT_PARTITION, *config.ITEM_KEY)
             .write.partitionBy(CURRENT_PARTITION).option("parquet.bloom.filter.enabled#delivery_id", "true")
             .parquet(f"{path}/charges"))
    else:
        rows.write.option("compression", "zstd").parquet(f"{path}/charges")
    spark.createDataFrame([(source_dir.rstrip("/"),)], "source string").coalesce(1).write.parquet(f"{path}/source")
    return path


def read_current(spark: SparkSession, path: str, source_dir: str) -> DataFrame:
    """Current charges written by ``write_current``; raises if they come from another folder."""
    source = spark.read.schema("source string").parquet(f"{path}/source").first()[0]
    if source != source_dir.rstrip("/"):
        raise ValueError(f"{path} holds the charges of {source}, not of {source_dir}")
    return spark.read.schema(CHARGES_SCHEMA).parquet(f"{path}/charges").select(*CHARGES_NAMES)


@contextmanager
def merged_once(spark: SparkSession, source_dir: str) -> Iterator[None]:
    """Merge the load log once for all jobs built inside the block."""
    if spark.conf.get(CURRENT_TABLE_SETTING, None):
        yield
        return
    spark.conf.set(CURRENT_TABLE_SETTING, write_current(spark, source_dir, gather=False))
    try:
        yield
    finally:
        spark.conf.unset(CURRENT_TABLE_SETTING)


def scoped(spark: SparkSession, source_dir: str, directions: Sequence[str] | None = config.DIRECTIONS,
           quarters: tuple[int, int] | None = config.QUARTERS) -> DataFrame:
    """In-scope current charges."""
    return in_scope(current(spark, source_dir), directions=directions, quarters=quarters)


def items(spark: SparkSession, source_dir: str, fields: Sequence[str] | None = None,
          directions: Sequence[str] | None = config.DIRECTIONS) -> DataFrame:
    """Pivoted items of the in-scope charges with the requested fields."""
    return pivot_items(scoped(spark, source_dir, directions=directions), fields)


def classify_items(rows: DataFrame) -> DataFrame:
    """Pivoted items with ship-point type, deployment, mode, channel and transfer type."""
    return classify_routes(classify_ship_points(rows))


def classified(spark: SparkSession, source_dir: str,
               directions: Sequence[str] | None = config.DIRECTIONS) -> DataFrame:
    """Items with every pivoted field, ship-point type, deployment, mode, channel and transfer type."""
    return classify_items(items(spark, source_dir, directions=directions))


def hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current product hierarchy as product-to-group rows."""
    return product_groups(read_table(spark, source_dir, "group_members"),
                          read_table(spark, source_dir, "group_scopes"),
                          read_table(spark, source_dir, "group_defs"))


def legacy_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The previous product hierarchy as product-to-group rows."""
    return legacy_product_groups(read_table(spark, source_dir, "legacy_members"),
                                 read_table(spark, source_dir, "legacy_groups"))


@dataclass
class Lookups:
    """The flattened hierarchy and the five lookups."""

    groups: DataFrame
    tables: dict[str, DataFrame]


def lookups(spark: SparkSession, source_dir: str) -> Lookups:
    return Lookups(hierarchy(spark, source_dir), {
        name: read_table(spark, source_dir, name) for name in ("programs", "countries", "origins", "carriers", "proxies")})


def enrich(classified_items: DataFrame, lk: Lookups) -> DataFrame:
    """Classified items with all lookups attached and the mix rules applied.

    Join semantics hold: an item matching k rows of a lookup appears k times.
    """
    return classify_mix(enrich_items(classified_items, lk.groups, lk.tables))


def enriched(spark: SparkSession, source_dir: str, directions: Sequence[str] | None = config.DIRECTIONS,
             lk: Lookups | None = None) -> DataFrame:
    """``enrich`` over the classified items of a folder."""
    return enrich(classified(spark, source_dir, directions=directions), lk or lookups(spark, source_dir))


# Reference SQL of the shared stages, for DuckDB over the same tables. Jobs
# append their own final SELECT. Current charges: latest row per charge key,
# soft deletes dropped.
CURRENT_CTE = """
current_charges AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY delivery_id, item_nr, product_id, leg_type, charge_name
            ORDER BY loaded_at DESC) AS version_rank
        FROM charges)
    WHERE version_rank = 1 AND coalesce(upper(trim(delete_flag, ' ')) <> 'D', true)
)"""

# The report scope over current charges.
IN_SCOPE_CTE = CURRENT_CTE + """,
in_scope AS (
    SELECT * FROM current_charges
    WHERE costed_flag = 'Y' AND delivery_type NOT IN ('NL', 'NLCC', 'LR')
      AND direction IN ('OB') AND rolling_quarter BETWEEN -5 AND 0
)"""


def items_cte(source: str = "in_scope") -> str:
    """Item pivot over the CTE ``source``, as a CTE named ``items``."""
    def bucket(value: str, legs: str) -> str:
        return f"coalesce(sum({value}) FILTER (WHERE leg_type IN ({legs})), 0)::DECIMAL(38,6)"
    sg, lh, fl = "'SEG1'", "'LH1', 'LH2', 'LH3'", "'FL'"
    return f"""
items AS (
    SELECT delivery_id, item_nr, product_id,
        max(direction) AS direction, max(costed_flag) AS costed_flag,
        max(fiscal_qtr_year) AS fiscal_qtr_year,
        max(trim(fiscal_year, ' ') || trim(fiscal_quarter, ' ')) AS fiscal_quarter,
        max(po_type) AS po_type, max(delivery_type) AS delivery_type,
        trim(max(dest_region), ' ') AS dest_region,
        max(dest_country) AS dest_country, max(source_country) AS source_country,
        upper(trim(trim(max(source_city), chr(160)), ' ')) AS source_city,
        max(ship_point) AS ship_point, upper(max(channel_detail)) AS channel_detail,
        max(pickup_category) AS pickup_category,
        upper(max(charter_deal_type)) AS charter_deal_type,
        upper(max(charter_flag)) AS charter_flag, max(rate_type) AS rate_type,
        max(raw_ship_point_type) AS raw_ship_point_type,
        max(quantity) AS units,
        coalesce(max(accrual_kg), 0)::DECIMAL(38,6) AS accrual_kg,
        {bucket('billed_kg', sg)} AS billed_kg_sg,
        {bucket('billed_kg', lh)} AS billed_kg_lh,
        {bucket('billed_final_kg', fl)} AS billed_kg_fl,
        {bucket('rated_kg', sg)} AS rated_kg_sg,
        {bucket('rated_kg', lh)} AS rated_kg_lh,
        {bucket('rated_kg', fl)} AS rated_kg_fl,
        {bucket('accrual_usd', sg)} AS accrual_usd_sg,
        {bucket('accrual_usd', lh)} AS accrual_usd_lh,
        {bucket('accrual_usd', fl)} AS accrual_usd_fl,
        coalesce(sum(accrual_usd), 0)::DECIMAL(38,6) AS accrual_usd_total,
        {bucket('rated_usd', sg)} AS rated_usd_sg,
        {bucket('rated_usd', lh)} AS rated_usd_lh,
        {bucket('rated_usd', fl)} AS rated_usd_fl,
        0::DECIMAL(38,6) AS fuel_surcharge_usd,
        max(carrier) FILTER (WHERE leg_type = 'SEG1') AS carrier_sg,
        max(carrier) FILTER (WHERE leg_type = 'LH1') AS carrier_lh,
        max(carrier) FILTER (WHERE leg_type = 'FL') AS carrier_fl,
        max(upper(carrier_type)) FILTER (WHERE leg_type = 'SEG1') AS carrier_type_sg,
        max(upper(carrier_type)) FILTER (WHERE leg_type = 'LH1') AS carrier_type_lh,
        max(upper(carrier_type)) FILTER (WHERE leg_type = 'FL') AS carrier_type_fl
    FROM {source}
    GROUP BY delivery_id, item_nr, product_id
)"""


# The current product hierarchy, as a CTE named ``product_groups``.
PRODUCT_GROUPS_CTE = """
product_groups AS (
    SELECT m.product_id, upper(d.group_name) AS product_group
    FROM group_members m
    JOIN group_scopes s ON s.group_code = m.group_code AND s.scope_id = m.scope_id
    JOIN group_defs d ON d.group_code = m.group_code
    WHERE s.scope_type = 'OPH' AND d.owner = 'Ops Finance' AND starts_with(d.group_name, 'OPH')
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining CTE fragments."""
    return "WITH " + ",".join(ctes) + "\n"
