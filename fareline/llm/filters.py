"""Bit fields that tell which rows can meet a set of keys at all, held by every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per key, and the most bits, which are 4 MB; beyond that more rows pass.
BITS_PER_KEY = 64
MOST_BITS = 1 << 25


def bit_field(keys: DataFrame) -> tuple[Column, int]:
    """A bit for every value of the hash column ``key``, as an array of longs, and the number of bits."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(6, (keys.count() * BITS_PER_KEY).bit_length()))
    word = F.shiftright(F.col("key").bitwiseAND(bits - 1), 6)
    set_bits = keys.select(word.alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
    words = set_bits.union(every).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    field = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("field"))
    return field.select(F.transform("field", lambda w: w["bits"])).scalar(), bits


def may_be_key(value: Column, field: Column, bits: int) -> Column:
    """Whether ``value`` may be among the keys of a bit field; a few others pass too."""
    word = F.get(field, F.shiftright(value.bitwiseAND(bits - 1), 6).cast("int"))
    return F.getbit(word, value.bitwiseAND(63).cast("int")) == 1
