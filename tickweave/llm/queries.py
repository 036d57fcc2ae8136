"""Named queries over a folder of tables, one for each operator of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (bpe, decontamination, importance, languages, licences, neighbours,
                           personal_data, secrets, simhash, token_files, top_scores, toxicity)
from tickweave.session import checkpoint_path

HELD_OUT_PART = 2


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest_neighbours(table(spark, sf_dir, "embeddings"),
                                         F.col("id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_contamination(table(spark, sf_dir, "documents"),
                                              table(spark, sf_dir, "benchmark"))


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return bpe.encoding_digests(table(spark, sf_dir, "documents"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page; the letter model learns from the documents."""
    model = languages.learn_letters(table(spark, sf_dir, "documents"))
    return languages.identify_pages(table(spark, sf_dir, "pages"), model)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return licences.scan_licences(table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates for every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in the documents."""
    base = tuple(rule.kind for rule in secrets.BASE_RULES)
    found = secrets.scan_secrets(table(spark, sf_dir, "documents"))
    return found.select("doc_id", *[F.get("kinds", F.lit(k)).alias(f"n_{kind}")
                                    for k, kind in enumerate(base)],
                        secrets.base_span_digest("spans", base).alias("base_sha256"), "spans")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from the labels."""
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_PART,
                          F.lit(False))
    model = toxicity.learn_model(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the documents."""
    found = personal_data.find_personal_data(table(spark, sf_dir, "documents"))
    return found.select("doc_id", *[f"n_{kind}" for kind in personal_data.KINDS],
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token files and lists the documents as read back from them."""
    path = checkpoint_path(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weights of all documents, and the tenth drawn for their likeness to the benchmark."""
    return importance.resample(table(spark, sf_dir, "documents"),
                               table(spark, sf_dir, "benchmark"))


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector."""
    return top_scores.highest_products(table(spark, sf_dir, "embeddings"), F.col("id") % 50 == 0)
