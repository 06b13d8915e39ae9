"""Whether a quoted fare is low or high for its route, against the route's quotes of the time before it.

How many quotes were cheaper in a span of time is the difference of two counts: those before the span's end and those
before its beginning. Each quote asks both. A route's quotes are numbered in order of time and cut into blocks of equal
size. An answer adds up the blocks before the moment, whose counts by price are summed once for all, and the part of the
block in which the moment lies. So no task needs all quotes of a route, however common the route is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.history import PART, in_order, running_total, stored
from farewatch.operators.quotes import ROUTE

DAYS_30 = 30 * 86_400_000
# Quotes in a block. Each answer looks at one block; the sums hold a row per block and price of a route.
BLOCK = 256


def _sums_before_blocks(quotes: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (route, block, price) in ``asked``: how many quotes in the blocks before are cheaper, and how many equal."""
    counts = quotes.groupBy("route", "price", "block").agg(F.count("*").alias("n"))
    blocks = Window.partitionBy("route", "price").orderBy("block")
    last = asked.groupBy("route").agg(F.max("block").alias("last"))
    # A sum holds from the block after the one that changed it to the next one that does.
    sums = (counts.withColumns({"equal": F.sum("n").over(blocks), "next": F.lead("block").over(blocks)})
            .join(last, "route").withColumn("end", F.least("next", "last")).filter("block < end")
            .select("route", F.explode(F.sequence(F.col("block") + 1, "end")).alias("block"), "price", "equal"))
    # At most two rows a cell. Blocks are put together at once, so that adding up the prices of a block needs no other shuffle.
    cells = (sums.unionByName(asked.select("route", "block", "price", F.lit(0).cast("long").alias("equal")))
             .repartition("route", "block").groupBy("route", "block", "price").agg(F.sum("equal").alias("equal_before")))
    lower = Window.partitionBy("route", "block").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("cheaper_before", F.coalesce(F.sum("equal_before").over(lower), F.lit(0)))


def fare_standing(quotes: DataFrame, span_ms: int = DAYS_30, block: int = BLOCK) -> DataFrame:
    """Each priced and dated quote with the number of quotes of its route in the ``span_ms`` before it, and how many of them
    were cheaper or cost the same. Quotes of the same millisecond don't count for each other; NULL is a place or currency
    of its own."""
    own = ["topic_partition", "record_offset", "route", "price", "update_timestamp"]
    time = F.col("update_timestamp")
    begin = F.coalesce(F.try_subtract(time, F.lit(span_ms)), F.lit(-2**63))

    def event(at, is_quote: bool):
        return F.struct(at.alias("at"), F.lit(is_quote).alias("is_quote"))

    # A quote asks at its own time, and once more at the beginning of its span.
    events = (quotes.filter("price is not null and update_timestamp is not null")
              .withColumn("route", F.struct(*ROUTE)).select(*own, F.inline(F.array(event(time, True), event(begin, False)))))
    order = ["at", "is_quote", "topic_partition", "record_offset"]
    numbers = running_total(in_order(events, ["route"], ["at"]), ["route"], order, F.col("is_quote").cast("long"), "number")
    # Quotes of the same millisecond are in the same part, and none of them is before another. Other questions sort before them.
    same = Window.partitionBy(PART, "route", "at", "is_quote")
    before = F.when(F.col("is_quote"), F.max("number").over(same) - F.count("*").over(same)).otherwise(F.col("number"))
    # Stored, as blocks, their sums and the questions each read it.
    counted = stored(numbers.withColumn("before", before).select(*own, "is_quote", "number", "before"))
    numbered = counted.filter("is_quote").select("route", "price", F.expr(f"(number - 1) div {block}").alias("block"),
                                                 F.col("number").alias("before"))
    # Where no quote came before a span, there is nothing to take away.
    questions = counted.filter("is_quote or before > 0").select(
        *own, F.when(F.col("is_quote"), 1).otherwise(-1).alias("sign"), "before", F.expr(f"before div {block}").alias("block"),
        F.expr(f"int(before % {block})").alias("inside"))

    prices = numbered.groupBy("route", "block").agg(F.array_sort(F.collect_list(F.struct("before", "price"))).alias("_b"))
    sums = _sums_before_blocks(numbered, questions.filter("block > 0").select("route", "block", "price").distinct())
    part = F.when(F.col("inside") > 0, F.slice("_prices", F.lit(1), F.col("inside"))).otherwise(F.array().cast("array<int>"))
    answers = (questions.join(prices.select("route", "block", F.col("_b.price").alias("_prices")), ["route", "block"], "left")
               .withColumn("_part", part)
               .withColumns({"cheaper": F.size(F.filter("_part", lambda p: p < F.col("price"))),
                             "equal": F.size(F.filter("_part", lambda p: p == F.col("price")))})
               .drop("_prices", "_part").join(sums, ["route", "block", "price"], "left"))

    def difference(count):
        return F.sum(F.col("sign") * count)

    return (answers.groupBy(*own).agg(
        difference(F.col("before")).alias("past_quotes"),
        difference(F.col("cheaper") + F.coalesce("cheaper_before", F.lit(0))).alias("cheaper_quotes"),
        difference(F.col("equal") + F.coalesce("equal_before", F.lit(0))).alias("equal_quotes"))
        .select("topic_partition", "record_offset", "route.*", "price", "update_timestamp", "past_quotes", "cheaper_quotes",
                "equal_quotes"))
