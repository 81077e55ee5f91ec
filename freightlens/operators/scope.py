"""Report scope: which current charges the freight report covers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens import config


def scope_condition(costed: str | None = config.COSTED,
                    directions: Sequence[str] | None = config.DIRECTIONS,
                    quarters: tuple[int, int] | None = config.QUARTERS,
                    excluded_types: Sequence[str] | None = config.EXCLUDED_DELIVERY_TYPES):
    """The scope as one condition; ``None`` switches a part off.

    Comparisons are exact; a NULL value never passes a part that is on.
    """
    cond = F.lit(True)
    if costed is not None:
        cond = cond & (F.col("costed_flag") == costed)
    if excluded_types is not None:
        cond = cond & F.col("delivery_type").isNotNull() & ~F.col("delivery_type").isin(*excluded_types)
    if directions is not None:
        cond = cond & F.col("direction").isin(*directions)
    if quarters is not None:
        lo, hi = quarters
        cond = cond & F.col("rolling_quarter").between(lo, hi)
    return cond


def in_scope(current: DataFrame, costed: str | None = config.COSTED,
             directions: Sequence[str] | None = config.DIRECTIONS,
             quarters: tuple[int, int] | None = config.QUARTERS,
             excluded_types: Sequence[str] | None = config.EXCLUDED_DELIVERY_TYPES) -> DataFrame:
    """Keep the current charges the report covers."""
    return current.filter(scope_condition(costed, directions, quarters, excluded_types))
