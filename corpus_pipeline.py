"""Cleans a text corpus stage by stage and turns what is left into tokens.

Every stage takes the session, the documents that its predecessor kept and the folder of input tables. All but the
last return the columns they were given. Each result is written as Parquet and read again, which cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import contamination, identifiers, near_duplicates, quality, tokens
from tickerpulse.llm.queries import GOOD_SCORE, vocabulary


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that resemble the examples labelled as bad."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class: the one with the smallest id, then the smallest text hash."""
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.groupBy("class_id", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = copies.groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "rows")).alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"), F.col("first.rows").alias("_rows"))
    text_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))
    single = docs.join(first.where("_rows = 1"), same, "left_semi")
    # Rows that repeat both id and text are the only ones of which one has to be picked.
    repeated = docs.join(first.where("_rows > 1"), same).dropDuplicates(["_hash"]).select(*docs.columns)
    return single.unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = contamination.leaked_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal identifiers in the texts by their kind."""
    found = docs.withColumn("_found", identifiers.found_in(F.col("text")))
    patterns = identifiers.learn_patterns(found.select(F.col("_found").alias("found")))
    spans = identifiers.with_all_spans(found, patterns, "_found", "_spans")
    return spans.withColumn("text", identifiers.masked(F.col("text"), F.col("_spans"))).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return docs.select("doc_id", tokens.token_ids(F.col("text"), vocabulary(spark)).alias("ids"))


STAGES = [("quality", keep_good_text), ("near_duplicates", keep_one_of_each), ("decontamination", drop_benchmark_leaks),
          ("personal_data", mask_personal_data), ("tokens", encode_text)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last result, read from the warehouse."""
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/corpus_pipeline_{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
