"""Mix documents of many sources to target weights, by thresholds on a hash of each document.

Every document has a fixed hash.  A source whose target is a fraction of its
words keeps the documents with hashes below a threshold; one whose target is
larger repeats all of them a whole number of times and takes the fraction on
top.  The thresholds come from histograms of words by source and hash bucket:
find the bucket in which the budget runs out, split only that bucket by the
next bits of the hash, and so on.  No document is sorted, and a smaller
budget always keeps a subset of what a larger one keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage

HASH_BITS = 48
LEVEL_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Target per source from (source, source_size).

    Sources ordered by code point, null last, weigh ``weights`` in turn and
    share the sum of all sizes.  No target exceeds ``max_repeats`` times its
    source's size; what is cut off goes to the others by weight, which comes
    to one common level of words per weight for all sources below their cap.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    capped = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_cap = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    sums = (
        capped.withColumn("_caps_before", F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_weights_left", F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_total", F.sum("source_size").over(everything))
    )
    level = (F.col("_total") - F.col("_caps_before")) / F.col("_weights_left")
    common = F.max(F.when(level * F.col("_weight") <= F.col("_cap"), level)).over(everything)
    target = F.when(common.isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), common * F.col("_weight")))
    return sums.select("source", "source_size", target.alias("target"))


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per ``_key`` the hash below which documents fill its budget, to the nearest document.

    ``rows`` has _key, _hash (``HASH_BITS`` bits) and size; ``budgets`` has
    _key and _budget.  Each level sums sizes by the next bits of the hash
    within the bucket where the budget runs out.
    """
    edge = budgets.select("_key", F.lit(0).cast("long").alias("_prefix"), F.col("_budget").cast("double").alias("_left"))
    for used in range(0, HASH_BITS, LEVEL_BITS):
        inside = rows.join(edge, "_key").where(F.shiftright("_hash", HASH_BITS - used) == F.col("_prefix"))
        bucket = F.shiftright("_hash", HASH_BITS - used - LEVEL_BITS)
        histogram = inside.groupBy("_key", bucket.alias("_bucket")).agg(F.sum("size").alias("_size"), F.first("_left").alias("_left"))
        upto = F.sum("_size").over(Window.partitionBy("_key").orderBy("_bucket"))
        passed = histogram.withColumn("_upto", upto).where(F.col("_upto") > F.col("_left"))
        first = F.min_by(F.struct("_bucket", (F.col("_left") - F.col("_upto") + F.col("_size")).alias("_left"), "_size"), "_bucket")
        edge = passed.groupBy("_key").agg(first.alias("_e")).select("_key", F.col("_e._bucket").alias("_prefix"), F.col("_e._left").alias("_left"), F.col("_e._size").alias("_size"))
    nearest = F.col("_prefix") + F.when(F.col("_left") * 2 >= F.col("_size"), 1).otherwise(0)
    return edge.select("_key", nearest.alias("_threshold"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted.

    Reads ``doc_id``, ``text`` and ``source``.  Documents without a word have
    size 0, whatever their number of copies; a null source is a source of its own.
    Repeated rows count as separate documents that are taken alike.  The
    choice depends only on doc_id and text, so reruns agree.  A source's
    taken words differ from its target by half a document at most, where
    hashes are distinct.  Columns named in ``carry`` are passed on.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 64 - HASH_BITS)
    rows = cut_lineage(docs.select("doc_id", *carry, "source", key.alias("_key"), hashed.alias("_hash"), word_count(F.col("text")).alias("size")), "mix")
    sizes = rows.groupBy("_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut_lineage(targets.select(key.alias("_key"), "source_size", "target", whole.cast("long").alias("_whole")), "mix-targets")
    budgets = plan.select("_key", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_budget"))
    thresholds = cut_lineage(budget_thresholds(rows.select("_key", "_hash", "size"), budgets), "mix-thresholds")
    plan = plan.join(thresholds, "_key", "left")
    copies = F.least(F.col("_whole") + F.when(F.col("_hash") < F.col("_threshold"), 1).otherwise(0), F.lit(max_repeats))
    mixed = rows.join(plan, "_key").withColumn("copies", copies.cast("int"))
    return mixed.select("doc_id", *carry, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
