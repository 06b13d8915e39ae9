"""Mixing sources to target weights: how many words of each document a training mix takes.

Each document gets a hash-random key. Within its source, documents are ordered by that key, word counts are summed
along the order, and the source is cut where its budget is used up. A budget above the source's size repeats the
source in whole epochs first. The order is computed in slices of the key range, so that a source of any size is
spread over many tasks: the slices' sums are added up first, then each slice sums its own documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.words import WORD_PATTERN

# Equal slices of the 64-bit key range in which a source is ordered; a power of two.
SLICES = 4096
_KEYS = ["_source", "_no_source", "_slice"]


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN + "+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source, from one row per source (``_source``, ``_no_source``, ``source_size``).

    Sources by code point, null last, get ``weights`` in turn and share the sum of all sizes in that proportion. No
    target exceeds ``max_epochs`` times its source; what is cut off there goes to the others by weight. That is the
    level ``least(cap, weight * level)`` at which the targets add up: with sources in order of cap / weight, it is
    the highest of the levels that result from capping each first few of them.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy("_no_source", "_source")
    by_cap = everything.orderBy(F.col("_cap") / F.col("_weight"), "_no_source", "_source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    return (totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
            .withColumn("_cap", F.col("source_size") * float(max_epochs))
            .withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
            .drop("_weight", "_cap", "_level"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Every row of ``docs`` with ``size`` (its words), ``source_size``, ``target`` (its source's words and budget)
    and ``taken`` (words the mix takes from it, repeats counted).

    The taken words of a source add up to its target, rounded: the document at the cut gives only its first words.
    The outcome depends on the rows alone, not on their order or partitioning. Null text has no words; null sources
    form one source; repeated rows count each; columns named like the four results are replaced. An empty table
    gives an empty result.
    """
    keyed = docs.drop("size", "source_size", "target", "taken").select(
        "*", word_count(F.col(text_column)).alias("size"),
        F.coalesce(F.col(source_column), F.lit("")).alias("_source"), F.col(source_column).isNull().alias("_no_source"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("_key"))
    keyed = keyed.withColumn("_slice", F.pmod(F.shiftright("_key", 64 - SLICES.bit_length() + 1), F.lit(SLICES)))

    slices = keyed.groupBy(*_KEYS).agg(F.sum("size").alias("_words"))
    totals = slices.groupBy("_source", "_no_source").agg(F.sum("_words").alias("source_size"))
    earlier = (Window.partitionBy("_source", "_no_source").orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (slices.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
              .join(source_targets(totals, weights, max_epochs), ["_source", "_no_source"]))

    ahead = Window.partitionBy(*_KEYS).orderBy("_key", id_column, "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    left = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (keyed.join(starts, _KEYS)
            .withColumn("_ahead", F.col("_start") + F.coalesce(F.sum("size").over(ahead), F.lit(0)))
            .withColumn("taken", (F.col("size") * epochs
                                  + F.greatest(F.lit(0), F.least("size", left - F.col("_ahead")))).cast("long"))
            .drop(*_KEYS, "_key", "_start", "_ahead"))


def mixed_documents(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document appears once for each time it is taken, and the one
    at its source's cut appears with its first words only. Documents without words take no part. ``n_chars``, where
    it exists, is set to the length of the text."""
    mixed = mix_sources(docs, text_column=text_column, **options)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = (mixed.filter("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
              .withColumn("_words", F.least("size", F.col("taken") - (F.col("_copy") - 1) * F.col("size"))))
    pieces = F.regexp_extract_all(text_column, F.lit(r"[\x20\x09-\x0D]*+" + WORD_PATTERN + "+"), F.lit(0))
    some = F.array_join(F.slice(pieces, 1, F.col("_words").cast("int")), "")
    cut = copies.withColumn(text_column, F.when(F.col("_words") < F.col("size"), some).otherwise(F.col(text_column)))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)
