"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.llm import (
    exact_top_k, lm_scoring, mixing, packing, personal_data, projected_search, ranked_search, repeated_text,
    secret_scan, simhash, toxicity, url_templates, whitening,
)
from freightlens.llm.common import read_table


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document remains without passages that earlier documents have."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents"), with_text=False)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's path templates."""
    return url_templates.judge_urls(read_table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document, by pattern and by incompressibility."""
    return secret_scan.scan_secrets(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document so that sources meet their targets."""
    return mixing.mix_documents(read_table(spark, folder, "documents")).drop("copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def pseudo_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the corpus, word by word from both sides."""
    return lm_scoring.score_documents(read_table(spark, folder, "documents"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 exact best integer inner products of every twentieth vector."""
    return exact_top_k.exact_top_k(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector, by inner product."""
    return projected_search.nearest_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document, by form and by the words before it."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened principal components of every vector."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
