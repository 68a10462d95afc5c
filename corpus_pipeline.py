"""Turn raw documents into sharded training text, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
``run`` applies all stages to the documents of a folder and writes what each
one keeps to the shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import decontaminate, mixing, ngram_join, quality, sharding
from fareline.sources.files import cut_lineage


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from all columns of ``docs``."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and that column's name.

    Ids of documents can be missing or repeated, so stages tell rows apart by
    this number.  It follows from a row's place in its file; documents that are
    not read from files are written with their numbers first.
    """
    row = free_name(docs, "row_number")
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select("*", F.xxhash64(place["file_path"], place["row_index"]).alias(row)), row
    except AnalysisException:
        return cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()), "row-numbers"), row


def by_row(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with the row number in place of the document id."""
    return docs.withColumn("doc_id", F.col(row))


def without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers stand in the ``doc_id`` of ``dropped``, and without the numbers."""
    dropped = dropped.select(F.col("doc_id").alias(row))
    return docs.join(dropped, row, "left_anti").drop(row)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    columns = docs.columns
    docs, row = with_row_numbers(docs)
    labels = docs.select("doc_id", row).join(quality.read_labels(spark, data_dir).distinct(), "doc_id")
    judged = quality.judge_documents(by_row(docs, row), labels.select(F.col(row).alias("doc_id"), "quality"))
    return without(docs, row, judged.where(~F.col("kept"))).select(*columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    columns = docs.columns
    docs, row = with_row_numbers(docs)
    groups = ngram_join.similar_documents(by_row(docs, row), width=5, percent=80)
    return without(docs, row, groups.where("doc_id <> component_id")).select(*columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; one or two words are none."""
    columns = docs.columns
    docs, row = with_row_numbers(docs)
    leaks = decontaminate.leaked_passages(by_row(docs, row), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(docs, row, leaks.where("n_item_words > 2")).select(*columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    columns = docs.columns
    docs, row = with_row_numbers(docs)
    mix = mixing.mix_documents(docs.select("doc_id", "text", "source", row), carry=(row,)).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1), "copies")).alias(free_name(docs, "copy"))
    return docs.join(mix.select(row, copy), row).select(*columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the training shard of every document as ``shard``, or ``shard_`` where the input has such a column."""
    return docs.withColumn(free_name(docs, "shard"), sharding.shard_of(docs["doc_id"], sharding.shard_tree(16)).cast("int"))


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
