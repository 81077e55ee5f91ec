"""Current charges: one row per charge key, as of the latest load.

The charge source is a load log. A charge whose accrual was still open may be
loaded again later, exact repeats occur, and soft deletes are rows with the
delete flag set. Every report reads the current version of each charge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.config import CHARGE_KEY, DELETED, KNOWN_LEGS
from freightlens.functions.columns import not_deleted


def latest_per_key(df: DataFrame, keys: Sequence[str] = CHARGE_KEY,
                   order: str = "loaded_at", tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order`` value.

    NULL key parts equal each other. Exact repeats collapse because only one
    row per key survives. The plan is a hash shuffle on the key with a
    per-key top-1 limit applied before the shuffle, so a key holding many
    rows is reduced on the map side and cannot overload one task. Rows tied
    on ``order`` are ranked by ``tie_break`` (ascending, NULLs first); with
    no tie-break either row may be kept.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc(),
                                          *[F.col(c).asc_nulls_first() for c in tie_break])
    return (df.withColumn("_version", F.row_number().over(w))
              .filter(F.col("_version") == 1)
              .drop("_version"))


def current_charges(charges: DataFrame, keys: Sequence[str] = CHARGE_KEY,
                    delete_flag: str = "delete_flag", marker: str = DELETED,
                    deterministic: bool = False) -> DataFrame:
    """Latest version of each charge, dropping charges whose latest row is deleted.

    A key whose latest row is a soft delete is absent even when older rows are
    not deleted; loading the same rows twice changes nothing. Two different
    rows of one key loaded at the same time are both valid; ``deterministic``
    ranks them by every other column so reruns keep the same one, at the cost
    of reading every column.
    """
    tie_break = [c for c in charges.columns if c not in keys and c != "loaded_at"] if deterministic else []
    return latest_per_key(charges, keys, tie_break=tie_break).filter(not_deleted(delete_flag, marker))


def quarantine_reason(legs: Sequence[str] = KNOWN_LEGS):
    """First failing row check, or NULL for a row fit for the report."""
    return (F.when(F.col("leg_type").isNull() | ~F.col("leg_type").isin(*legs), "leg_type")
             .when(F.col("rolling_quarter").isNull(), "rolling_quarter")
             .when(F.col("quantity").isNull(), "quantity"))


def split_quarantine(current: DataFrame, legs: Sequence[str] = KNOWN_LEGS
                     ) -> tuple[DataFrame, DataFrame]:
    """Split current charges into (passing rows, quarantined rows with a reason)."""
    marked = current.withColumn("reason", quarantine_reason(legs))
    passing = marked.filter(F.col("reason").isNull()).drop("reason")
    quarantined = marked.filter(F.col("reason").isNotNull())
    return passing, quarantined
