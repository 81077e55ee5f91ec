"""Prepare a training corpus: filter, deduplicate, mask secrets, mix sources and pack.

Each stage takes ``(spark, docs, folder)`` and works on everything the stage
before it kept. ``run`` writes each stage's result to the cluster's shared
folder, so a lost executor costs at most the stage it was working on.

Documents with a NULL or empty text pass all stages, though of several one stays as they are near
duplicates of each other, and end as a piece holding only the end token. Other columns may be NULL
or missing, except for ``doc_id``, ``text`` and ``source``, and further ones are carried along up to packing.
Repeated rows share one fate in each stage. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import mixing, packing, secret_scan, simhash, toxicity
from freightlens.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity machine rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents until each source meets its target share."""
    return mixing.repeat_mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
