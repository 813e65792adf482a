"""Corpus jobs over a folder of exported tables: (spark, folder) to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import (
    clustering,
    decontamination,
    language,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    sharding,
    url_filter,
)

#: Rules of the URL filter, as host and path.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]

#: Domain of each source of the corpus; other sources are "web".
SOURCE_DOMAINS = {"books": ["src10", "src11", "src12", "src13"], "reference": ["src14", "src15", "src16"], "forums": ["src17", "src18", "src19"]}

#: Target weights by domain, then language, then source; groups without an entry weigh 1 among their siblings.
TARGET_WEIGHTS = {("web",): 5.0, ("books",): 3.0, ("reference",): 2.0, ("forums",): 1.0,
                  ("web", "en"): 4.0, ("books", "en"): 2.0, ("web", "en", "src0"): 2.0}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(parts: int) -> Column:
    """A stable fold of each document, from 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(0))


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from training."""
    docs = _documents(spark, folder)
    held_out = _fold(4) == 2
    identify = language.language_of(language.train(docs.where(~held_out)), spark)
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.langs", "found.shares")


def corpus_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; fold 1 of 5 is held out from training."""
    return language_model.score(_documents(spark, folder), _fold(5) != 1).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle=3, similarity=0.85)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES, model)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return licenses.find_licenses(_documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and how often to read each, for half of the corpus's tokens at the target weights."""
    return mix_documents(_documents(spark, folder)).select("doc_id", "lang", "source", "epochs")


def mix_documents(docs: DataFrame) -> DataFrame:
    domain = F.lit("web")
    for name, sources in SOURCE_DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, TARGET_WEIGHTS)


def _trained_secrets(docs: DataFrame) -> list[float]:
    seeds = docs.sparkSession.range(secret_scan.TRAINING_SAMPLES)
    return secret_scan.train(secret_scan.random_samples(seeds).unionByName(secret_scan.identifier_samples(docs)))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = secret_scan.with_secrets(docs, _trained_secrets(docs))
    number = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secret_scan.as_text(F.col("base_spans")), 256).alias("base_sha256"),
                        secret_scan.as_text(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """docs with secrets masked in their texts and n_chars renewed where a text changed."""
    rows = docs.select("text", F.struct("*").alias("row"))  # So no column can clash with those of the scan.
    found = secret_scan.with_secrets(rows, _trained_secrets(docs)).withColumn(
        "text", secret_scan.masked(F.col("text"), F.col("spans")))
    renewed = {"text": F.col("text"),
               "n_chars": F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*(renewed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 0 of 5 is held out from training."""
    docs = _documents(spark, folder)
    held_out = _fold(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = quality.quality_of(quality.train(docs.where(~held_out), labels.where(~held_out)), spark)
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents hold."""
    return decontamination.find_benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings."""
    return clustering.cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size."""
    return sharding.shard_documents(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version")
