"""Reading and writing shared by the corpus operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import run_dir

# A word: a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. The same pattern works in Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_text(name: str = "doc_id") -> Column:
    """An id column as text for a pandas function, where numbers beside a NULL would lose their last digits."""
    return F.col(name).cast("long").cast("string").alias(name)


def whole_ids(texts: pd.Series) -> pd.api.extensions.ExtensionArray:
    """Ids passed by ``id_text`` as whole numbers again."""
    return pd.array([None if pd.isna(text) else int(text) for text in texts], dtype="Int64")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the cluster's shared folder and read back.

    The steps after it neither repeat the work before it nor depend on the
    executors that did it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
