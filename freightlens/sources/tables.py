"""Readers for the charge fact, the hierarchy and the lookups.

Tables are Parquet files or folders named ``<name>.parquet`` below one
source folder. Readers return plain DataFrames; Catalyst prunes the columns a
job does not use and pushes filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightlens.schemas import CHARGES_NAMES, TABLE_SCHEMAS
from freightlens.sources.footers import one_per_layout
from freightlens.sources.schema_check import require_columns

LOOKUPS = ("group_members", "group_scopes", "group_defs", "carriers",
           "programs", "countries", "origins", "proxies")
LEGACY = ("legacy_members", "legacy_groups", "legacy_items")

# Schemas that are read at the same time where a table's files differ.
FOOTER_READERS = 16


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """Path a file stream reads for table ``name``: its folder, or its single file.

    The last character is written as a one-character class, which makes the
    path a glob matching exactly that name; a file stream accepts a glob but
    not a plain file path.
    """
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named table from ``source_dir`` with its declared schema.

    A declared schema needs no footer scan to infer types, and columns the
    source adds are simply not read.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def stored_schemas(spark: SparkSession, source_dir: str, name: str) -> list[StructType]:
    """The different schemas stored in a table's files; reads footers only, many at a time."""
    root = table_path(source_dir, name)
    table = spark.read.parquet(root)
    files = table.inputFiles()
    if len(files) < 2:
        return [table.schema]
    reader = spark.read.option("basePath", root)
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda file: reader.parquet(file).schema, one_per_layout(spark, files)))
    return [schema for n, schema in enumerate(schemas) if schema not in schemas[:n]]


def load_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The charge fact with its 40 documented columns.

    Raises when any file lacks one of them: a declared schema would read it as
    NULL, and a report would publish zeros.
    """
    for schema in stored_schemas(spark, source_dir, "charges"):
        require_columns(schema, CHARGES_NAMES)
    return read_table(spark, source_dir, "charges").select(*CHARGES_NAMES)


def load_lookups(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three hierarchy tables and five lookups, by name."""
    return {name: read_table(spark, source_dir, name) for name in LOOKUPS}


def load_legacy(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The previous model: its hierarchy and its pre-pivoted items."""
    return {name: read_table(spark, source_dir, name) for name in LEGACY}
