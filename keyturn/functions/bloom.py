"""Blocked Bloom filter using built-in functions. Each key sets bits in one 64-bit word, so a probe is one lookup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The false positive rate is about 0.5%. The filter is capped at 16 MB (eight million keys); beyond that the rate rises.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
_MOST_WORDS = 1 << 21


def might_contain(keys: DataFrame, key_hash: Column) -> Column:
    """Check whether ``key_hash`` might be the ``xxhash64`` of a row in ``keys``. There are no false negatives."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def word_index(value: Column) -> Column:
        return (F.shiftrightunsigned(value, 6 * _BITS_PER_KEY) % num_words).cast("int")

    def bit_mask(value: Column) -> Column:
        positions = (
            F.shiftright(value, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", F.expr("1L"), p) for p in positions),
        )

    key_masks = keys.select(F.xxhash64(*keys.columns).alias("key")).select(
        word_index(F.col("key")), bit_mask(F.col("key"))
    )
    bitset = (
        keys.sparkSession.range(num_words)
        .selectExpr("int(id) AS word", "0L AS bits")
        .union(key_masks)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return (
        bit_mask(key_hash).bitwiseAND(
            F.bitwise_not(F.get(bitset.scalar(), word_index(key_hash)))
        )
        == 0
    )
