"""Comparing the footers of a table's Parquet files on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Footers that one task reads.
FILES_PER_TASK = 64
# Where Spark keeps the column types that it wrote.
SPARK_TYPES = b"org.apache.spark.sql.parquet.row.metadata"


def footer_layout(uri: str) -> str:
    """The columns and types of one Parquet file as text.

    A file in a store that only Spark can open, or a damaged one, is its own layout, so
    that Spark itself reads it, or fails on it, in the end.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs

    try:
        store, path = fs.FileSystem.from_uri(uri)
        footer = pq.read_metadata(path, filesystem=store)
    except (pa.ArrowException, OSError):
        return uri
    columns = [footer.schema.column(n) for n in range(len(footer.schema))]
    return repr([(c.path, c.physical_type, str(c.logical_type)) for c in columns]
                + [(footer.metadata or {}).get(SPARK_TYPES)])


def layouts(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``file`` and ``layout`` of every file."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(layout=[footer_layout(uri) for uri in batch["file"]])

    listed = spark.createDataFrame([(file,) for file in files], "file string")
    return listed.repartition(-(-len(files) // FILES_PER_TASK)).mapInPandas(read, "file string, layout string")


def one_per_layout(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """One file of each different layout."""
    return [file for _, file in layouts(spark, files).groupBy("layout").agg(F.min("file")).collect()]
