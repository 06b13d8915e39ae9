"""Chances of falling fares, on rows made up for the tests and on stored quotes."""

from datetime import datetime, timezone

from farewatch.operators.booking import DAY_MS, book_or_wait
from farewatch.plans import batch

START = int(datetime(2026, 3, 18, tzinfo=timezone.utc).timestamp() * 1000)
QUOTE = ("topic_partition int, record_offset long, departure string, arrival string, currency string, price int, "
         "update_timestamp long")


def test_dear_quotes_are_likelier_to_fall(spark):
    # 90 to 110, without a trend over time.
    known = [(0, i, "A", "B", "EUR", 90 + i * 8 % 21, START - 1 - i * DAY_MS) for i in range(42)]
    few = [(1, i, "A", "C", "EUR", 100, START - 1 - i) for i in range(29)]
    asked = [(2, 0, "A", "B", "EUR", 60, START), (2, 1, "A", "B", "EUR", 100, START), (2, 2, "A", "B", "EUR", 150, START + 7 * DAY_MS - 1),
             (2, 3, "A", "B", "EUR", 0, START), (2, 4, "A", "B", "EUR", 2**31 - 1, START)]
    left_out = [(3, 0, "A", "B", "EUR", 60, START + 7 * DAY_MS), (3, 1, "A", "C", "EUR", 60, START), (3, 2, "A", "B", None, 60, START),
                (3, 3, "A", "B", "EUR", None, START), (3, 4, "A", "B", "EUR", 60, None), (3, 5, "A", "B", "EUR", 100, -2**63)]
    rows = book_or_wait(spark.createDataFrame(known + few + asked + left_out, QUOTE)).collect()
    chance = {r.record_offset: r.fall_chance for r in rows}
    assert len(rows) == 5 and {r.topic_partition for r in rows} == {2}
    assert 0 <= chance[3] <= chance[0] < 0.01 and 0.2 < chance[1] < 0.8 and 0.99 < chance[2] <= chance[4] <= 1


def test_equal_prices_and_no_quotes(spark):
    same = [(0, i, "A", "B", "EUR", 100, START - 5) for i in range(30)] + [(1, 0, "A", "B", "EUR", 100, START)]
    assert 0.4 < book_or_wait(spark.createDataFrame(same, QUOTE)).first().fall_chance < 0.6
    assert book_or_wait(spark.createDataFrame([], QUOTE)).collect() == []


def test_chances_agree_with_what_was_quoted_later(spark, sf001):
    quotes = [q for q in batch.dedup_flight_quotes(spark, sf001).collect() if q.price is not None and q.update_timestamp is not None]
    at = {(q.topic_partition, q.record_offset): q.update_timestamp for q in quotes}
    errors = []
    for r in batch.book_or_wait(spark, sf001).collect():
        now = at[r.topic_partition, r.record_offset]
        later = [q.price for q in quotes if (q.departure, q.arrival, q.currency) == (r.departure, r.arrival, r.currency)
                 and 0 < q.update_timestamp - now <= 7 * DAY_MS]
        if later:
            errors.append((r.fall_chance - (sum(later) / len(later) < r.price)) ** 2)
    assert len(errors) > 50 and sum(errors) / len(errors) < 0.15  # always answering 0.5 gives 0.25
