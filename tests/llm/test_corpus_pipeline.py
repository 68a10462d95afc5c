"""Stages of the corpus pipeline on small made-up documents whose ids are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, lang string"


def text_of(seed, n=80):
    return " ".join(random.Random(seed).choices(["w%d" % i for i in range(900)], k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented benchmark and labels."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, text_of(1, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_one_copy_stays_and_is_mixed_once(spark, folder):
    import corpus_pipeline as stages

    rows = [(7, text_of(2), "s", "en")] * 3 + [(None, text_of(3), "s", "en")] * 3 + [(None, text_of(4), "s", "en"), (7, text_of(5), "s", "en")]
    kept = stages.distinct_documents(spark, spark.createDataFrame(rows, SCHEMA), folder)
    expected = Counter(text_of(i) for i in (2, 3, 4, 5))
    assert Counter(r.text for r in kept.collect()) == expected
    mixed = stages.mixed_sources(spark, kept, folder)
    assert Counter(r.text for r in mixed.collect()) == expected and mixed.columns == ["doc_id", "text", "source", "lang"]


def test_rejected_documents_take_no_others_along(spark, folder):
    import corpus_pipeline as stages

    good, leak = text_of(6), text_of(7) + " " + text_of(1, 30)
    docs = spark.createDataFrame([(i, t, "s", "en") for i in (None, 7) for t in (good, leak, "too short")], SCHEMA)
    judged = stages.good_documents(spark, docs, folder)
    assert sorted(r.text for r in judged.collect()) == sorted([good, leak] * 2)
    assert [r.text for r in stages.clean_of_benchmarks(spark, judged, folder).collect()] == [good] * 2


def test_columns_with_names_of_the_pipeline_change_nothing(spark, folder):
    """Extra columns are kept as they are, whatever their names."""
    import corpus_pipeline as stages

    rows = [(i, text_of(i % 9 + 10), "s%d" % (i % 2), "en") for i in range(12)] + [(20, "too short", "s0", "en")]
    plain = clashing = spark.createDataFrame(rows, SCHEMA)
    names = ["_row_id", "row_number", "_taken", "copies", "size", "component_id", "kept", "shard"]
    for name in names:
        clashing = clashing.withColumn(name, F.lit(3))
    for _, stage in stages.STAGES:
        plain, clashing = stage(spark, plain, folder), stage(spark, clashing, folder)
    assert clashing.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), *names, "shard_"]
    assert clashing.where(F.greatest(*names) == 3).count() == plain.count()
    assert sorted(map(str, clashing.select("doc_id", "text", "shard_").collect())) == sorted(str(r).replace("shard=", "shard_=") for r in plain.select("doc_id", "text", "shard").collect())
