"""Prepare a training corpus: from raw documents to the weighted mixture that a model reads.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as Parquet under the session's shared
checkpoint folder and read back as the next stage's docs, so a lost executor never costs more than the present stage.
All stages but the last return the columns of `documents`; the last adds how often to read each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm import decontamination, language, near_duplicates, queries
from tillwright.operators.keys import dense_ids, max_id
from tillwright.session import checkpoint_root, new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts whose language cannot be told, such as those without any letter; texts in several languages stay."""
    identify = language.language_of(language.train(docs), spark)
    return docs.where(identify("text")["lang"] != language.UNDETERMINED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate texts keep the one with the smallest doc_id; of rows with the same doc_id and text, one.

    Every text is judged by itself, also where texts share a doc_id or have none; those come after all others. Only their
    rows are numbered anew, so that other texts need not move.
    """
    checkpoint_root(spark)
    shared = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    single = near_duplicates.pick(docs.where("doc_id is not null"), shared, "left_anti")
    others = docs.where("doc_id is null").unionByName(near_duplicates.pick(docs, shared)).dropDuplicates(["doc_id", "text"])
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    row = next(name for i in range(len(docs.columns) + 1) if (name := f"row_{i}") not in docs.columns)
    numbered = single.withColumn(row, F.col("doc_id")).unionByName(dense_ids(others, order, row, max_id(docs, "doc_id")))
    found = near_duplicates.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    dropped = found.where("not kept").select(F.col("doc_id").alias(row)).checkpoint()
    return near_duplicates.pick(numbered, dropped, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    holds_passage = decontamination.passage_detector(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(~holds_passage("text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return queries.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents by the target weights of their domain, language and source."""
    return queries.mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
