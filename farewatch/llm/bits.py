"""Sets of 64-bit numbers in bit arrays of fixed size, built by Spark and sent to all tasks.

A number's own hash says which bit stands for it. A set may seem to have numbers that share a bit with another, so what
passes has to be checked once more, but it never lacks one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.words import mix

# 2 ** 26 bits are 8 MB. Spark's bitmap functions keep 32,768 bits in each bitmap.
BITS, BITMAP_BITS = 26, 32768


def bit_of(numbers: np.ndarray) -> np.ndarray:
    return mix(numbers.view(np.uint64)) >> np.uint64(64 - BITS)


def bit_set(places: DataFrame) -> Broadcast:
    """The bits whose places, from 0, are in the only column of ``places``."""
    place = F.col(places.columns[0]) + 1  # Spark counts from 1
    bitmaps = places.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
    bits = np.zeros((2**BITS // BITMAP_BITS, BITMAP_BITS // 8), dtype=np.uint8)
    for number, some in bitmaps.collect():  # at most 2,048 bitmaps of 4 kB
        bits[number - 1] = np.frombuffer(some, np.uint8)
    return places.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def member_bits(numbers: DataFrame) -> Broadcast:
    """The set of the numbers in the only column, none of them null."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(bit_of(batch.column(0).to_numpy()).astype(np.int64))], ["place"])

    return bit_set(numbers.mapInArrow(places, "place long"))


def has_bits(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` may be in the set."""
    return are_set(bits, bit_of(numbers))


def are_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_match(rows: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` equals none in ``others``, so that a join of both shuffles less.

    None that has a match is dropped. Only the bits of ``others`` are sent to the tasks, 8 MB however many rows there are.
    """
    if rows.schema[column].dataType != others.schema[column].dataType:
        return rows  # equal values of two types have different hashes
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - BITS) + 1  # Spark counts from 1
    bitmaps = (others.groupBy(F.bitmap_bucket_number(place).alias("_bitmap"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(place) == F.col("_bitmap"))
                     & (F.getbit(byte, position % 8) == 1), "left_semi")
