"""Schema drift detection for the charge source.

The upstream fact changes width from time to time. Jobs select their inputs
by name; this check reports every missing, added or retyped column before a
report runs, and ``require_columns`` stops a run that would read a missing
column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freightlens.schemas import CHARGES_COLUMNS, REQUIRED_CHARGE_COLUMNS

DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def drift_rows(actual: T.StructType,
               expected: Sequence[tuple[str, T.DataType]] = CHARGES_COLUMNS) -> list[tuple]:
    """(column, status, expected type, actual type) for each difference.

    Names compare case-insensitively; types as Spark simple type strings.
    """
    have = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual.fields}
    want = {name.lower(): (name, dtype.simpleString()) for name, dtype in expected}
    rows = []
    for key, (name, dtype) in want.items():
        if key not in have:
            rows.append((name, "missing", dtype, None))
        elif have[key][1] != dtype:
            rows.append((name, "type_changed", dtype, have[key][1]))
    for key, (name, dtype) in have.items():
        if key not in want:
            rows.append((name, "added", None, dtype))
    return rows


def schema_drift(spark: SparkSession, schemas: Sequence[T.StructType],
                 expected: Sequence[tuple[str, T.DataType]] = CHARGES_COLUMNS) -> DataFrame:
    """One row per column that is missing, added or retyped in any of a table's ``schemas``.

    Where files differ from each other, missing comes before retyped.
    """
    found: dict[str, tuple] = {}
    for row in sorted((row for schema in schemas for row in drift_rows(schema, expected)),
                      key=lambda row: ("missing", "type_changed", "added").index(row[1])):
        found.setdefault(row[0].lower(), row)
    return spark.createDataFrame(list(found.values()), DRIFT_SCHEMA)


def require_columns(source: DataFrame | T.StructType,
                    required: Sequence[str] = REQUIRED_CHARGE_COLUMNS) -> DataFrame | T.StructType:
    """Return ``source`` unchanged, or raise when a required column is missing."""
    have = {f.name.lower() for f in (source if isinstance(source, T.StructType) else source.schema).fields}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise ValueError(f"charge source lacks required columns: {', '.join(missing)}")
    return source
