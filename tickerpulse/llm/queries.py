"""The corpus operators with production settings, each over a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import (collocations, contamination, filter_audit, identifiers, language, near_duplicates, quality, rules,
                             set_join, shards, tokens, url_rules)
from tickerpulse.llm.sampling import held_out

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 40
#: A text with a lower score counts as bad.
GOOD_SCORE = 0.7
URL_RULES = [url_rules.Rule("allow", "org"), url_rules.Rule("block", "example.org", "/es/"),
             url_rules.Rule("block", "example.org", "/en/1"), url_rules.Rule("allow", "com", "/fr/"),
             url_rules.Rule("block", "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> list[bytes]:
    """The multilingual byte-level vocabulary in a folder of tokenizer files, TOKENIZER_DIR if none is given."""
    return tokens.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    model = language.fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.unsure")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, copied or paraphrased."""
    return contamination.contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def adaptive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it lies within the limits of its language and source."""
    texts = rules.measured(_table(spark, folder, "documents"), ["doc_id", "lang", "source"])
    return rules.judged(texts, ["lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    found = _table(spark, folder, "documents").select(
        "doc_id", tokens.token_digest(F.col("text"), vocabulary(spark)).alias("found"))
    return found.select("doc_id", "found.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards have nearly equal sizes in bytes."""
    return shards.assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal identifiers in every document: counts and a digest of the base patterns', and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", identifiers.found_in(F.col("text")).alias("found"))
    spans = identifiers.with_all_spans(found, identifiers.learn_patterns(found), "found", "spans")
    base = F.col("found.base")
    ranks = F.transform(base, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(identifiers.KINDS)]
    return spans.select("doc_id", *counts, F.sha2(identifiers.span_text(base), 256).alias("base_sha256"),
                        identifiers.span_text(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by its own rule or that of the addresses it is tied to."""
    pages = _table(spark, folder, "pages")
    return url_rules.judged_urls(pages, URL_RULES, url_rules.page_links(pages))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    model = quality.fit_quality(documents, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each source, in every order of application."""
    failures = filter_audit.failed_filters(_table(spark, folder, "documents"))
    return filter_audit.interaction_report(failures, _table(spark, folder, "labels"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def similar_document_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document among those that share nearly all of their three-word runs."""
    return set_join.similar_documents(_table(spark, folder, "documents"))
