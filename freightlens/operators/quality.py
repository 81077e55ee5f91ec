"""Reusable data-quality checks; each returns a DataFrame of findings.

Checks list every violation: nothing is capped or sampled. Global checks
return exactly one row, with zeros over an empty input.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.columns import col, list_distinct


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, NULL a value of its own."""
    return df.select(*columns).distinct()


def value_counts(df: DataFrame, columns: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per combination of ``columns``; the counts sum to the input size."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def by_count(df: DataFrame, count: str, keys: Sequence[str]) -> DataFrame:
    """Largest counts first, then the keys ascending with NULLs last."""
    return df.orderBy(F.desc(count), *[F.asc_nulls_last(k) for k in keys])


def in_leg_order(df: DataFrame, legs: Sequence[str], leg: str = "leg_type",
                 then: Sequence[str] = ()) -> DataFrame:
    """Rows in transport order of their leg (unknown and NULL legs last), then ``then``."""
    position = F.array_position(F.array(*[F.lit(x) for x in legs]), F.col(leg))
    rank = F.when(position > 0, position).otherwise(F.lit(len(legs) + 1))
    return df.orderBy(rank, F.asc_nulls_last(leg), *[F.asc_nulls_last(c) for c in then])


def inspect_item(df: DataFrame, keys: dict[str, object], columns: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` equal the given values, with ``columns``."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.filter(cond).select(*columns)


def check_domain(df: DataFrame, column: str, allowed: Sequence[str],
                 name: str = "row_count") -> DataFrame:
    """Each stored value of ``column`` with its count and whether it is allowed.

    NULL is its own value and is never allowed.
    """
    return (value_counts(df, [column], name)
            .withColumn("allowed", F.coalesce(F.col(column).isin(*allowed), F.lit(False))))


def find_conflicts(df: DataFrame, keys: Sequence[str], column: str, count_name: str,
                   label: Column | None = None, label_name: str = "legs") -> DataFrame:
    """Groups whose rows carry more than one distinct non-NULL ``column`` value.

    With ``label``, also lists the group's distinct labels, sorted and joined.
    """
    aggs = [F.count_distinct(col(column)).alias(count_name)]
    if label is not None:
        aggs.append(list_distinct(label).alias(label_name))
    return df.groupBy(*keys).agg(*aggs).filter(F.col(count_name) > 1)


def find_duplicates(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Key values occurring in more than one row, with their row count."""
    return value_counts(df, keys, name).filter(F.col(name) > 1)


def null_audit(df: DataFrame, columns: dict[str, str], total_name: str = "total_items") -> DataFrame:
    """One row: the row count and, per output name, the rows where a column is NULL."""
    return df.agg(F.count(F.lit(1)).alias(total_name),
                  *[F.count_if(F.col(c).isNull()).alias(out) for out, c in columns.items()])


def check_additive(df: DataFrame, parts: Sequence[str], total: str, tolerance: str = "0.01",
                   total_name: str = "total_items", name: str = "mismatches") -> DataFrame:
    """One row: rows counted and rows whose parts miss ``total`` by more than ``tolerance``.

    Exact decimal arithmetic; the tolerance is a decimal literal.
    """
    diff = F.abs(sum((F.col(p) for p in parts[1:]), F.col(parts[0])) - F.col(total))
    return df.agg(F.count(F.lit(1)).alias(total_name),
                  F.count_if(diff > F.lit(Decimal(tolerance))).alias(name))


def match_rate(df: DataFrame, dim: DataFrame, on: str,
               labels: tuple[str, str] = ("source_products", "matched_products")) -> DataFrame:
    """Two rows: distinct non-NULL ``on`` values, and those present in ``dim``.

    One pass: each distinct value is flagged by a left join with the
    distinct dim values, then both counts come from one aggregate.
    """
    values = df.select(on).filter(F.col(on).isNotNull()).distinct()
    listed = dim.select(on).distinct().withColumn("_hit", F.lit(True))
    counts = values.join(listed, on, "left").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("_hit").isNotNull()).alias("_hits"))
    pairs = F.array(F.struct(F.lit(labels[0]).alias("metric"), F.col("_all").alias("value")),
                    F.struct(F.lit(labels[1]).alias("metric"), F.col("_hits").alias("value")))
    return counts.select(F.explode(pairs).alias("_m")).select("_m.metric", "_m.value")


def unmatched(df: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value ``dim`` does not list.

    The distinct dim values are broadcast when their size is proven small.
    """
    return df.join(dim.select(on).distinct(), on, "left_anti")


def audit_quantity(df: DataFrame, keys: Sequence[str], flag: str = "reporting_flag",
                   quantity: str = "quantity", flagged: str = "Y") -> DataFrame:
    """Groups where the flag-filtered quantity sum differs from the maximum quantity.

    Groups whose maximum is NULL are listed too.
    """
    out = df.groupBy(*keys).agg(
        F.max(quantity).alias("max_quantity"),
        F.coalesce(F.sum(F.when(F.col(flag) == flagged, F.col(quantity))), F.lit(0).cast("long"))
         .alias("flagged_quantity"))
    return out.filter(F.col("max_quantity").isNull()
                      | (F.col("max_quantity") != F.col("flagged_quantity")))


def pattern_label(code: str, patterns: Sequence[tuple[str, str]],
                  other: str = "OTHER") -> Column:
    """Pattern label of ``code``: first matching regular expression, NULL for NULL codes."""
    expr = F.when(F.col(code).isNull(), F.lit(None).cast("string"))
    for label, regex in patterns:
        expr = expr.when(F.col(code).rlike(regex), label)
    return expr.otherwise(other)
