"""Document fingerprints by consistent weighted sampling, in SQL functions only.

A document's terms are its pairs of neighbouring words, weighted by how often they occur. Weights are whole numbers, so
a term with weight ``w`` stands for its occurrences 1 to ``w``. For each sample, every occurrence has a hash, and the
document's sample is the occurrence with the smallest one: it is drawn evenly from the whole weight, and stays the same
in any other document that still has it and nothing smaller. Two documents have the same sample with a probability equal
to their generalised Jaccard similarity ``J``, the sum of the smaller weights over the sum of the larger ones. The share
of equal samples has a standard error of ``sqrt(J * (1 - J) / 128)``, 0.044 at most.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.storage import store
from farewatch.llm.words import WORD_PATTERN

# Samples are drawn in groups: each occurrence is repeated once for each group.
GROUP, GROUPS = 16, 8
# Bytes kept of each sample. Two different samples agree by chance once in 65,536 times.
BYTES = 2
_SEEDS = [random.Random(i).getrandbits(63) for i in range(GROUP)]
_NO_ID = -2**63
_KEY = ["_id", "_hash"]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN + "+"), F.lit(0))


def sample_versions(texts: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``original`` and ``edited``: samples (two bytes each, null without words) of two versions of a text.

    ``texts`` has ``key`` (different for each row), the words ``_a`` and ``_b`` of both versions, and ``_same``, how
    many words at their beginning are equal; terms among those are weighed and sampled once for both. If ``texts`` is
    partitioned by the key, nothing is shuffled.
    """
    first, rest = F.greatest(F.col("_same") - 1, F.lit(0)), F.greatest("_same", F.lit(1))
    long = 2**31 - 1
    parts = F.array(
        F.struct(F.lit(1).alias("in_a"), F.lit(1).alias("in_b"), F.slice("_a", 1, first).alias("l"), F.slice("_a", 2, first).alias("r")),
        *[F.struct(F.lit(a).alias("in_a"), F.lit(1 - a).alias("in_b"), F.slice(words, rest, F.lit(long)).alias("l"),
                   F.slice(words, rest + 1, F.lit(long)).alias("r")) for a, words in ((1, "_a"), (0, "_b"))])
    pairs = texts.select(*key, F.inline(parts)).select(*key, "in_a", "in_b", F.inline(F.arrays_zip("l", "r")))
    terms = (pairs.select(*key, "in_a", "in_b", F.xxhash64("l", "r").alias("_term")).groupBy(*key, "_term")
             .agg(F.sum("in_a").alias("_a"), F.sum("in_b").alias("_b")))
    # Occurrences in both versions go to side 0, the others to 1 (original) or 2 (edited).
    number = F.explode(F.sequence(F.lit(1), F.greatest("_a", "_b").cast("int"))).alias("_number")
    side = F.when(F.col("_number") <= F.least("_a", "_b"), 0).when(F.col("_a") > F.col("_b"), 1).otherwise(2)
    seeds = F.array(*[F.lit(i) for i in range(GROUPS)])
    drawn = (terms.select(*key, "_term", "_a", "_b", number)
             .select(*key, F.xxhash64("_term", "_number").alias("_occurrence"), side.alias("_side"), F.explode(seeds).alias("_group")))
    mixed = F.xxhash64("_occurrence", "_group")
    best = drawn.select(*key, "_group", "_side", mixed.alias("_mixed")).groupBy(*key, "_group", "_side").agg(*[
        F.min(F.xxhash64(F.col("_mixed").bitwiseXOR(F.lit(_SEEDS[i])))).alias(f"_{i}") for i in range(GROUP)])

    def version(side: int) -> Column:
        values = [F.min(F.when(F.col("_side").isin(0, side), F.col(f"_{i}"))) for i in range(GROUP)]
        return F.when(values[0].isNotNull(), F.array(*values))

    chosen = best.groupBy(*key, "_group").agg(version(1).alias("_a"), version(2).alias("_b"))
    whole = chosen.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_group", "_a", "_b"))).alias("_all"))

    def packed(groups: Column) -> Column:
        digits = F.transform(F.flatten(groups), lambda s: F.lpad(F.hex(s.bitwiseAND(256**BYTES - 1)), 2 * BYTES, "0"))
        return F.unhex(F.array_join(digits, ""))

    return whole.select(*key, packed(F.col("_all._a")).alias("original"), packed(F.col("_all._b")).alias("edited"))


def fingerprint(samples: Column) -> Column:
    """Samples as text, four hexadecimal digits each; empty for a text without words."""
    return F.coalesce(F.hex(samples), F.lit(""))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples; 1 for two texts without words and 0 if one of them has none."""
    count = GROUP * GROUPS
    places = F.sequence(F.lit(1), F.lit(BYTES * (count - 1) + 1), F.lit(BYTES))
    equal = F.size(F.filter(places, lambda at: F.substring(one, at, F.lit(BYTES)) == F.substring(other, at, F.lit(BYTES))))
    return F.when(one.isNull() & other.isNull(), 1.0).when(one.isNull() | other.isNull(), 0.0).otherwise(
        equal / float(count))


def _with_next(docs: DataFrame) -> DataFrame:
    """Every distinct ``_id`` and ``_hash`` with ``_n`` and the key of the document after it by descending id
    (``_next_id``, ``_next_hash``; after the last comes the first).

    Keys are range-sorted. Within a partition the next row is the next document; the last row of a partition is
    followed by the first of the next one.
    """
    falling = [F.desc("_id"), F.desc("_hash")]
    keys = docs.select(*_KEY, "_n").distinct().repartitionByRange(*falling)
    keys = store(keys.withColumn("_part", F.spark_partition_id()), "document-order")
    key = F.struct(*_KEY)
    heads = keys.groupBy("_part").agg(F.max(key).alias("_head"))  # one row per partition
    order = Window.orderBy("_part")
    first = F.first("_head").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("_part", F.coalesce(F.lead("_head").over(order), first).alias("_after"))
    inside = F.lead(key).over(Window.partitionBy("_part").orderBy(*falling))
    return (keys.withColumn("_inside", inside).join(F.broadcast(heads), "_part")
            .withColumn("_next", F.coalesce("_inside", "_after"))
            .select(*_KEY, "_n", F.col("_next._id").alias("_next_id"), F.col("_next._hash").alias("_next_hash")))


def edit_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all documents and of edited versions, to show how far a fingerprint follows an edit.

    In the edited text, the last third of the characters (rounded down) is replaced by as many from the beginning of the
    next document, by descending id. Returns per row: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness (0 to 1) of the document's fingerprint to that of the edited text
    (``near_edited``) and of the next document (``near_next``).

    Null texts count as empty. Documents without an id come last; texts that share an id follow each other by a hash
    of their text; rows that repeat as a whole get the same results. A single document is followed by itself.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("_id"),
                        F.xxhash64(text).alias("_hash"), text.alias("_text"))
    order = _with_next(keyed.withColumn("_n", F.length("_text")))
    third = F.floor(F.col("_n") / 3).cast("int")
    before = order.select(F.col("_next_id").alias("_id"), F.col("_next_hash").alias("_hash"),
                          F.col("_id").alias("_for_id"), F.col("_hash").alias("_for_hash"), "_n")
    texts = keyed.dropDuplicates(_KEY)
    ends = texts.join(before, _KEY).select(F.col("_for_id").alias("_id"), F.col("_for_hash").alias("_hash"), "_n",
                                           F.substring("_text", F.lit(1), third).alias("_end"))
    edited = F.concat(F.substring("_text", F.lit(1), F.col("_n") - third), F.col("_end"))
    both = texts.join(ends, _KEY).withColumn("_edited", edited)
    facts = (both.select(*_KEY, "_n", F.unhex(F.sha2("_edited", 256)).alias("_digest"))
             .join(before.select(*_KEY, "_for_id", "_for_hash"), _KEY))
    # The last word of what stays may go on differently.
    stays = F.regexp_count(F.substring("_text", F.lit(1), F.col("_n") - third), F.lit(WORD_PATTERN + "+"))
    words = both.select(*_KEY, words_of(F.col("_text")).alias("_a"), words_of(F.col("_edited")).alias("_b"),
                        F.greatest(stays - 1, F.lit(0)).alias("_same"))
    # Stored together, so that texts are shuffled once for both.
    samples = store(facts.join(sample_versions(words, _KEY), _KEY, "left"), "samples")
    following = samples.select(F.col("_for_id").alias("_id"), F.col("_for_hash").alias("_hash"),
                               F.col("original").alias("_following"))
    results = samples.join(following, _KEY).select(
        *_KEY, F.col("_n").cast("long").alias("n_chars"), F.lower(F.hex("_digest")).alias("edited_sha256"), fingerprint(F.col("original")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("original"), F.col("edited")).alias("near_edited"),
        likeness(F.col("original"), F.col("_following")).alias("near_next"))
    own_id = F.when(F.col("_id") != _NO_ID, F.col("_id")).cast(docs.schema[id_column].dataType).alias(id_column)
    return keyed.select(*_KEY).join(results, _KEY).select(own_id, *results.columns[2:])
