"""The operators applied to whole tables of a landed corpus: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgate.llm import (
    decontamination,
    exact_copies,
    language,
    language_model,
    licenses,
    mixing,
    near_copies,
    quality,
    repeated_passages,
    secrets,
    toxicity,
    whitening,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of equal texts and the row of the group that stays."""
    return exact_copies.exact_copies(table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: credential-like values, told apart by how many sources hold them."""
    return secrets.scan_secrets(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words and test items of the benchmark that it repeats."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of shingles and its group of near copies."""
    return near_copies.near_copies(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its probability of being sampled into the training mixture, and the decision."""
    return mixing.mixture(table(spark, root, "documents")).drop("row_key")


def language_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per document and per web page: its language, from its text and from where it was found."""
    docs = language.document_evidence(table(spark, root, "documents"))
    pages = language.page_evidence(table(spark, root, "pages"))
    no_id = F.lit(None).cast("long")
    found = language.identify(docs, "doc_id")
    on_pages = language.identify(pages, "page_id", fit_on=docs.withColumnRenamed("doc_id", "page_id"))
    return found.withColumn("page_id", no_id).unionByName(on_pages.withColumn("doc_id", no_id))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely its text is toxic, learned from the labelled part."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely its text is of good quality, learned without labels."""
    return quality.score_quality(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under word counts and under the backoff automaton."""
    return language_model.score_texts(table(spark, root, "documents"))


def common_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated passage of 50 words or more: the document, its place there and another document that has it."""
    return repeated_passages.repeated_passages(table(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licenses that it names or carries, and where it names them."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding and component: its place on the component, scaled to unit variance."""
    return whitening.whiten(table(spark, root, "embeddings"))
