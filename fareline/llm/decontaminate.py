"""Find passages of test sets in training documents, also where single words were changed.

A seed mask picks some of a few neighbouring words and ignores the others.
The picked words of every place in the test items are hashed and joined with
those of every place in the documents, so a changed word spoils only the
seeds that pick it.  Each hit lays the whole item over the document, and the
words that agree there are counted, over the item and in its best stretch.

Every task holds the test seeds, so texts stay where they are.  Test seeds
come in batches of a bounded size, one after another, however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.licenses import words_of
from fareline.sources.files import cut_lineage

#: 1 picks a word, 0 ignores it.  Any stretch in which half of the words, and at least six, agree holds one of these.
SEED_MASKS = ("111", "1101", "1011", "10101", "11001", "100101", "110001")
#: Items of one or two words are looked up as a whole.
WHOLE_MASKS = ("1", "11")
#: An item is not found by fewer equal words than this, unless it is shorter and stands there as a whole.
LEAST_WORDS = 6
#: A part of an item is found where equal words outnumber the others by this many.
PASSAGE_WORDS = 10
#: Bytes of test seeds and their items that are sent to all tasks at a time.
BATCH_BYTES = 128 << 20


def word_codes(text: Column) -> Column:
    return F.transform(words_of(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))


def seeds(codes: Column, place: Column, masks: tuple[str, ...]) -> Column:
    """The hash under each mask at ``place``; null where the mask reaches over the end."""

    def seed(number: int, mask: str) -> Column:
        # shifted and joined by exclusive or: the codes are hashes already, and this stays short compiled code
        picked = [F.shiftleft(F.get(codes, place + i), 5 * i + number) for i, c in enumerate(mask) if c == "1"]
        return reduce(lambda a, b: a.bitwiseXOR(b), picked)  # null where the mask reaches over the end

    return F.array(*(seed(n, m) for n, m in enumerate(masks)))


def with_seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """A row for each place and mask number, with the columns of ``rows`` (codes among them)."""
    # an empty text gives places without a word, whose seeds are null
    places = rows.select("*", F.explode(F.sequence(F.lit(0), F.size("codes") - 1)).alias("place"))
    return places.select("*", F.posexplode(seeds(F.col("codes"), F.col("place"), masks)).alias("mask", "seed")).where("seed is not null")


def best_stretch(agrees: Column) -> Column:
    """By how many the true entries outnumber the others in the stretch where they do so most."""
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(so_far: Column, same: Column) -> Column:
        run = F.greatest(so_far["run"] + F.when(same, 1).otherwise(-1), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(agrees, start, step, lambda end: end["best"])


def agreeing_places(places: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Where a seed of ``items`` hits a place of a document and enough of the item's words agree."""
    hits = places.join(F.broadcast(items), "seed").withColumn("start", F.col("place") - F.col("item_place"))
    # only the words under the item go on from here: a long document times its hits would not fit into memory
    lead = F.least("start", F.lit(0))
    under = F.slice("codes", F.greatest("start", F.lit(0)) + 1, F.size("item") + lead)
    hits = hits.select("doc_id", "item_id", "start", "item", lead.alias("lead"), F.explode(F.array(under)).alias("under"))
    agrees = F.transform("item", lambda code, i: F.coalesce(F.get("under", i + F.col("lead")) == code, F.lit(False)))
    laid = hits.select("doc_id", "item_id", "start", F.size("item").alias("size"), agrees.alias("agrees"))
    found = laid.select("doc_id", "item_id", "start", "size", "agrees", F.size(F.filter("agrees", lambda same: same)).alias("n"))
    enough = (F.col("n") * 100 >= F.col("size") * percent) & (F.col("n") >= F.least("size", F.lit(LEAST_WORDS)))
    return found.where(enough | (best_stretch(F.col("agrees")) >= PASSAGE_WORDS)).select("doc_id", "item_id", "start", "size", "n")


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = SEED_MASKS, percent: int = 50, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """(doc_id, item_id, start_word, n_matched, n_item_words) for each test item found in a document.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``.  An item is found where at least ``percent`` hundredths of
    its words, and no fewer than ``LEAST_WORDS``, stand in the document at the
    same distances; a shorter item must stand there as a whole.  It is also
    found where a part of it does: a stretch in which equal words outnumber
    the others by ``PASSAGE_WORDS``.  The place with the most equal words is
    returned; it is negative if the document starts within the item.  Null and
    empty texts match nothing.  Repeated rows of either table give one result.
    Test seeds go to all tasks in batches of about ``batch_bytes``, each of which
    reads the documents once.
    """
    every = masks + WHOLE_MASKS
    items = with_seeds(benchmark.select("item_id", word_codes(F.col("text")).alias("codes")), every)
    whole = F.array(*(F.lit(len(m) if m in WHOLE_MASKS else 0) for m in every))[F.col("mask")]
    items = items.where(F.when(F.size("codes") <= len(WHOLE_MASKS), F.size("codes")).otherwise(0) == whole)
    items = items.select("item_id", F.col("codes").alias("item"), F.col("place").alias("item_place"), "seed").distinct()
    items = cut_lineage(items, "item-seeds")
    size = items.agg(F.coalesce(F.sum(8 * F.size("item").cast("long") + 64), F.lit(0))).first()[0]
    batches = -(-size // batch_bytes) or 1
    places = with_seeds(docs.select("doc_id", word_codes(F.col("text")).alias("codes")), every)
    found = [agreeing_places(places, items.where(F.pmod("seed", F.lit(batches)) == i), percent) for i in range(batches)]
    best = F.max(F.struct("n", (-F.col("start")).alias("back"), "size")).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        (-F.col("best.back")).cast("long").alias("start_word"),
        F.col("best.n").cast("long").alias("n_matched"),
        F.col("best.size").cast("long").alias("n_item_words"),
    )
