"""Ready-made jobs over the text tables of a data folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import decontaminate, licenses, line_dedup, mixing, ngram_join, quality, repeats, scoring, sharding, urls, warc

#: Captures carry no time of their own; page n counts as taken n seconds after this.
FIRST_CAPTURE = 1_700_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host rules and URL globs."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 16 training shards."""
    return sharding.shard_documents(documents(spark, data_dir), 16)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose how often each document is taken so that sources meet their target weights."""
    return mixing.mix_documents(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by text rules and tokenizer fertility."""
    return quality.judge_documents(documents(spark, data_dir), quality.read_labels(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in WARC archives and return the capture index read back from them."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    captured = F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.coalesce("page_id", F.lit(0)))
    index = warc.archive_round_trip(pages.select("page_id", "url", "html", captured.alias("captured")))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word runs."""
    return ngram_join.similar_documents(documents(spark, data_dir), width=3, percent=90)


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten documents or more; return what is left of each document as a digest."""
    kept = line_dedup.drop_shared_lines(documents(spark, data_dir), least_documents=10, least_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that its text names or quotes."""
    return licenses.scan_licenses(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in training documents, with the place and number of matching words."""
    return decontaminate.leaked_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model learnt from four fifths of them."""
    return scoring.score_documents(documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 200 bytes that occurs again; return what is left of each document as a digest."""
    kept = repeats.without_repeats(documents(spark, data_dir), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
