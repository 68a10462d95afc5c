"""Find licence phrases and near copies of licence templates in documents.

Phrases are looked up word by word.  A template matches where a stretch of the
text, over line ends too, holds a given share of its distinct words.  The
template's words are ordered from the rarest in the corpus on; a stretch that
misses all of its first few words cannot match, so only the surroundings of
these words are checked, twice the template's length to either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters, A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def phrase_places(words: Column, phrases: tuple[tuple[str, str], ...]) -> Column:
    """An array of (start, label) for all places where a phrase's words stand one after the other."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def here(i: Column) -> Column:
            fits = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                fits = fits & (F.get(words, i + k) == part)
            return fits

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)
        found = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
        return F.when(F.size(words) >= len(parts), found).otherwise(F.array().cast("array<struct<start:bigint,label:string>>"))

    return F.concat(*(places(*p) for p in phrases))


def template_tokens(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """(template, label, length, token, size) with a row for each distinct word of each template."""
    rows = [(i, label, len(text.split()), sorted(set(text.split()))) for i, (label, text) in enumerate(templates)]
    frame = spark.createDataFrame(rows, "template int, label string, length int, tokens array<string>")
    return frame.select("template", "label", "length", F.explode("tokens").alias("token"), F.size("tokens").alias("size"))


def matching_blocks(docs: DataFrame, templates: tuple[tuple[str, str], ...], percent: int) -> DataFrame:
    """(doc_id, label, score) for each stretch that holds ``percent`` hundredths of a template's words."""
    tokens = template_tokens(docs.sparkSession, templates)
    words = docs.select(F.explode(words_of(F.col("text"))).alias("token"))
    counts = words.join(F.broadcast(tokens.select("token").distinct()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = tokens.join(counts, "token", "left").select("template", "label", "length", "size", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token").alias("t"))
    needed = F.ceil(F.col("size") * F.lit(percent) / 100).cast("int")
    ordered = ranked.groupBy("template", "label", "length", "size").agg(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["token"]).alias("order"))
    ordered = ordered.withColumn("needed", needed)
    first = F.expr("slice(order, 1, size - needed + 1)")
    prefixes = cut_lineage(ordered.select("*", F.posexplode(first).alias("place", "token")), "template-prefixes")  # a few rows per template
    rare = F.array(*(F.lit(r["token"]) for r in prefixes.select("token").distinct().collect()))

    texts = docs.select("doc_id", words_of(F.col("text")).alias("words")).where(F.arrays_overlap("words", rare))
    hits = texts.select("doc_id", "words", F.posexplode("words").alias("at", "token")).join(F.broadcast(prefixes), "token")
    first_word = F.greatest(F.col("at") - 2 * F.col("length"), F.lit(0))
    around = F.slice("words", first_word + 1, F.col("at") - first_word + 2 * F.col("length") + 1)
    # only these words go on from here, not the whole text for each hit
    around = hits.select("doc_id", "label", "size", "needed", "order", F.explode(F.array(around)).alias("around"))
    shared = F.size(F.array_intersect("order", "around"))
    return around.where(shared >= F.col("needed")).select("doc_id", "label", (shared / F.col("size")).alias("score"))


def scan_licenses(
    docs: DataFrame,
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    percent: int = 90,
) -> DataFrame:
    """Licence labels of every document.

    Reads ``doc_id`` and ``text``; a null text has no words.  ``n_base``
    counts the places of ``phrases``, ``first_word`` and ``last_word`` are the
    least and greatest word they start at.  ``labels`` adds the templates
    found.  ``score`` is 1 for a phrase, else the best share of a template's
    words in one stretch.  Repeated rows are labelled alike; rows that share a
    doc_id share their template labels.  An empty table gives an empty result.
    """
    blocks = matching_blocks(docs, templates, percent).groupBy(F.col("doc_id").alias("_id"))
    found = cut_lineage(blocks.agg(F.collect_set("label").alias("more"), F.max("score").alias("best")), "template-matches")
    text = F.coalesce(F.col("text"), F.lit(""))
    may_hold = F.lower(text).rlike("|".join(BETWEEN_WORDS.join(phrase.split()) for phrase, _ in phrases))
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    words = docs.select("doc_id", may_hold.alias("may"), words_of(text).alias("words"))
    base = words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("may"), phrase_places(F.col("words"), phrases)).otherwise(none).alias("places"))
    joined = base.join(found, base["doc_id"].eqNullSafe(found["_id"]), "left")
    own = F.array_distinct(F.transform("places", lambda p: p["label"]))
    every = F.array_union(own, F.coalesce("more", F.array().cast("array<string>")))
    starts = F.transform("places", lambda p: p["start"])
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
