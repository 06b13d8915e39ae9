"""Column expressions with the semantics the price jobs need.

All of them are built-in Spark expressions (JVM side, code generated), except
``normal_form_udf`` which needs Unicode normalisation that Spark lacks and
runs as an Arrow-batched pandas UDF over distinct values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400
# 0001-01-01 and 9999-12-31 as days from 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_part0(text: Column | str, index: int, sep: str = "_") -> Column:
    """Zero-based part ``index`` of ``text`` split at every literal ``sep``.

    A part beyond the last is NULL, an empty part is ``''``, and a NULL or
    empty text gives NULL. (Spark's ``split_part`` is one-based and returns
    ``''`` when out of range; ``split`` takes a regex, so ``sep`` is quoted.)
    """
    pattern = "\\Q" + sep + "\\E"
    return F.get(F.split(F.nullif(col_(text), F.lit("")), pattern, -1), index)


def int_div(a: Column, b: Column) -> Column:
    """``a div b`` for integers, truncated toward zero; NULL when ``b`` is 0."""
    a, b = a.cast("long"), b.cast("long")
    return F.when(b != 0, F.call_function("div", a, b))


def truncated_avg(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero (559 and 732 give 645), as INT.

    NULL when the group has no value to average.
    """
    return F.when(count > 0, int_div(total, count)).cast("int")


def pair_mean(sum_f: Column, n_f: Column, sum_h: Column, n_h: Column) -> Column:
    """Mean of ``f + h`` over all pairs of non-null f and h values.

    Each side is summarised by its sum and count of non-null values, so the
    mean over the ``n_f * n_h`` pairs is
    ``(sum_f * n_h + sum_h * n_f) / (n_f * n_h)`` (eager aggregation: the
    pairs themselves are never produced). NULL when either side is empty.
    """
    num = sum_f.cast("double") * n_h.cast("double") + sum_h.cast("double") * n_f.cast("double")
    den = n_f.cast("double") * n_h.cast("double")
    return F.when(den > 0, num / den)


# Fractions are summed in steps of 2^-30, about a billionth.
_STEPS = 1 << 30
SUM_PARTS = {"whole": "bigint", "steps": "bigint", "large": "double"}


def sum_parts(price: Column, prefix: str = "") -> list[Column]:
    """Aggregates that add up to the sum of ``price`` and don't depend on the order of rows: the sum of the whole numbers,
    that of the fractions in steps of 2^-30, and that of numbers beyond 2^52, which occur in broken messages only."""
    plain = F.abs(price) < float(2**52)
    floor = F.floor(F.when(plain, price)).cast("long")
    parts = [floor, F.round((F.when(plain, price) - floor) * _STEPS).cast("long"), F.when(~plain, price.cast("double"))]
    return [F.sum(part).alias(prefix + name) for part, name in zip(parts, SUM_PARTS)]


def exact_sum(prefix: str = "") -> Column:
    """The sum whose parts ``sum_parts`` has found, as a double; 0 for no numbers."""
    whole, steps, large = (F.coalesce(F.col(prefix + name), F.lit(0)) for name in SUM_PARTS)
    return whole.cast("double") + steps.cast("double") / _STEPS + large


def quote_second(ms: Column | str) -> Column:
    """Epoch milliseconds to epoch seconds by integer division (fraction dropped)."""
    return int_div(col_(ms), F.lit(1000))


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone; NULL outside the years 1 to 9999."""
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY))
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.try_cast("int")))


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value (via whole seconds)."""
    return utc_date_of_seconds(quote_second(ms))


def utc_date_of_ts(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_seconds(F.unix_seconds(col_(ts)))


def utc_time_string(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    day_start = F.floor(seconds / F.lit(SECONDS_PER_DAY)) * SECONDS_PER_DAY
    sod = (seconds - day_start).cast("int")
    return F.when(seconds.isNotNull(), F.concat(
        utc_date_of_seconds(seconds).cast("string"), F.lit(" "),
        F.format_string("%02d:%02d:%02d", F.floor(sod / 3600).cast("int"),
                        F.floor((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))))


def hour_floor(ts: Column | str) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_(ts)) / F.lit(3600)) * 3600)


def epoch_ms_ts(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    ms = col_(ms)
    return F.when(ms.between(FIRST_DAY * MS_PER_DAY, (LAST_DAY + 1) * MS_PER_DAY - 1), F.timestamp_millis(ms))


def json_object(*names: str, **exprs: Column) -> Column:
    """JSON object text of the given columns; NULL values written as ``null``."""
    fields = [F.col(n) for n in names] + [c.alias(k) for k, c in exprs.items()]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def normal_form(text: str | None) -> str | None:
    """Unicode NFC, outer white space removed, inner runs made one space, case folded."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


@F.pandas_udf(T.StringType())
def normal_form_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched ``normal_form``; used on distinct place names only."""
    return texts.map(normal_form, na_action="ignore")
