"""Sets of small numbers as bits in an array column, tested without a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_array(places: DataFrame, words: int) -> Column:
    """An array of ``words`` 64-bit words with the bits at the places ``p`` set, made once and read as a scalar."""
    bits = places.selectExpr("p div 64 word", "shiftleft(1L, cast(p % 64 as int)) bits")
    empty = places.sparkSession.range(words).selectExpr("id word", "0L bits")
    ordered = bits.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return ordered.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("w")).checkpoint().scalar()


def has_bit(array: Column, place: Column) -> Column:
    """Whether the bit at ``place`` is set."""
    return F.getbit(F.element_at(array, F.floor(place / 64).cast("int") + 1), (place % 64).cast("int")) == 1
