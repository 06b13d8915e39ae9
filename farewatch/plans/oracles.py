"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each statement runs over the stored tables registered as views under their
table names. They spell the jobs out literally - join then aggregate, every
pair produced - so they check the Spark plans (which aggregate before
joining and skip needless de-duplication) independently. The decode step is
written once per feed, from the feed's declared schema, and used as a CTE.
"""

from __future__ import annotations

from farewatch.sources.decode import FEEDS, FeedSpec

NUMBER_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?"
INT_RANGE = {"int": (-2147483648, 2147483647), "bigint": (-9223372036854775808, 9223372036854775807)}


def _field(name: str, type_name: str) -> tuple[str, str]:
    """(value expression, bad-value expression) for one declared field."""
    path = f"'$.\"{name}\"'"
    t = f"json_type(j, {path})"
    s = f"json_extract_string(j, {path})"
    absent = f"({t} IS NULL OR {t} = 'NULL')"
    if type_name in INT_RANGE:
        lo, hi = INT_RANGE[type_name]
        v = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS HUGEINT) "
             f"WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS HUGEINT) "
             f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{NUMBER_TEXT}') "
             f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS HUGEINT) END")
        bad = f"(NOT {absent} AND coalesce(NOT (({v}) BETWEEN {lo} AND {hi}), true))"
        cast = "INTEGER" if type_name == "int" else "BIGINT"
        return f"CASE WHEN NOT {bad} THEN CAST(({v}) AS {cast}) END", bad
    if type_name == "double":
        v = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE) "
             f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{NUMBER_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END")
        return v, f"(NOT {absent} AND ({v}) IS NULL)"
    if type_name == "boolean":
        v = (f"CASE WHEN {absent} THEN NULL WHEN {t} = 'BOOLEAN' THEN {s} = 'true' "
             f"WHEN {t} = 'VARCHAR' THEN regexp_full_match({s}, '\\s*true\\s*', 'i') ELSE false END")
        return v, "false"
    v = (f"CASE WHEN {absent} THEN NULL WHEN {t} = 'VARCHAR' THEN {s} "
         f"ELSE CAST(json_extract(j, {path}) AS VARCHAR) END")
    return v, "false"


def parsed_sql(spec: FeedSpec) -> str:
    """Every distinct record of a feed with its outcome and typed fields."""
    fields = [_field(n, t) for n, t in spec.fields]
    # j is the payload when it is one JSON object, else NULL (the JSON
    # functions are only ever applied to valid text)
    j = ("CASE WHEN json_valid(payload) THEN "
         "(CASE WHEN json_type(payload) = 'OBJECT' THEN payload END) END")
    bad_any = " OR ".join(f"({b})" for _, b in fields)
    cols = ", ".join(f"{v} AS {n}" for (v, _), (n, _t) in zip(fields, spec.fields))
    outcome = (f"CASE WHEN j IS NULL THEN 'not_object' "
               f"WHEN {bad_any} THEN 'bad_value' ELSE 'decoded' END")
    return (f"SELECT topic_partition, record_offset, record_ts, payload, {cols}, {outcome} AS outcome "
            f"FROM (SELECT *, {j} AS j FROM (SELECT DISTINCT * FROM {spec.table}))")


def decoded_sql(spec: FeedSpec) -> str:
    names = ", ".join(spec.field_names)
    return (f"SELECT topic_partition, record_offset, record_ts, {names} "
            f"FROM ({parsed_sql(spec)}) WHERE outcome = 'decoded'")


def _with_feeds(body: str, *feeds: str) -> str:
    ctes = ", ".join(f"{f} AS ({decoded_sql(FEEDS[f])})" for f in feeds)
    return f"WITH {ctes}{body if body.startswith(',') else ' ' + body}"


HOTEL_CITY = "string_split(nullif(name_rating_city_country, ''), '_')"


def _part(i: int) -> str:
    return f"{HOTEL_CITY}[{i + 1}]"


DECODE_FLIGHT_USD_SQL = _with_feeds("SELECT topic_partition, record_offset, FLIGHTTIME, DEPARTURE, ARRIVAL, "
                                    "PRICE_USD, CURRENCY FROM flight_usd", "flight_usd")
DECODE_HOTEL_USD_SQL = _with_feeds("SELECT topic_partition, record_offset, CITY, PRICE_USD, CURRENCY "
                                   "FROM hotel_usd", "hotel_usd")
DECODE_FLIGHT_QUOTES_SQL = _with_feeds("SELECT topic_partition, record_offset, airline, flightno, departure, "
                                       "arrival, price, currency, update_timestamp FROM flight_quotes",
                                       "flight_quotes")
DECODE_HOTEL_QUOTES_SQL = _with_feeds("SELECT topic_partition, record_offset, name_rating_city_country, price, "
                                      "breakfast_included, update_timestamp FROM hotel_quotes", "hotel_quotes")

QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{s.table}' AS topic, topic_partition, record_offset, outcome AS reason, payload "
    f"FROM ({parsed_sql(s)}) WHERE outcome <> 'decoded'" for s in FEEDS.values())

FEED_QUALITY_SQL = " UNION ALL ".join(
    f"SELECT '{s.table}' AS topic, (SELECT count(*) FROM {s.table}) AS table_rows, count(*) AS messages, "
    f"count(*) FILTER (WHERE outcome = 'decoded') AS decoded, "
    f"count(*) FILTER (WHERE outcome = 'not_object') AS not_object, "
    f"count(*) FILTER (WHERE outcome = 'bad_value') AS bad_value, "
    f"count(payload) - count(DISTINCT payload) AS resent FROM ({parsed_sql(s)})" for s in FEEDS.values())

QUOTE_LISTING_SQL = _with_feeds("SELECT airline, departure, arrival, flightno, price, currency FROM flight_quotes",
                                "flight_quotes")

AVG_FARE_SQL = _with_feeds(
    "SELECT DEPARTURE, ARRIVAL, CAST(trunc(avg(PRICE_USD)) AS INTEGER) AS AVERAGE_PRICE, CURRENCY "
    "FROM flight_usd GROUP BY DEPARTURE, ARRIVAL, CURRENCY", "flight_usd")

CHEAPEST_TRIP_SQL = _with_feeds(
    "SELECT f.DEPARTURE, f.ARRIVAL, CAST(min(f.PRICE_USD + h.PRICE_USD) AS INTEGER) AS TOTAL_PRICE, f.CURRENCY "
    "FROM flight_usd f JOIN hotel_usd h ON h.CITY = f.ARRIVAL GROUP BY f.DEPARTURE, f.ARRIVAL, f.CURRENCY",
    "flight_usd", "hotel_usd")

TRIP_PAIRS_SQL = _with_feeds(
    "SELECT f.topic_partition AS flight_partition, f.record_offset AS flight_offset, "
    "h.topic_partition AS hotel_partition, h.record_offset AS hotel_offset, f.DEPARTURE, f.ARRIVAL, f.CURRENCY, "
    "f.PRICE_USD AS flight_price, h.PRICE_USD AS hotel_price, f.PRICE_USD + h.PRICE_USD AS TRIP_PRICE "
    "FROM flight_usd f JOIN hotel_usd h ON h.CITY = f.ARRIVAL", "flight_usd", "hotel_usd")

TRIP_PAIR_COUNTS_SQL = _with_feeds(
    "SELECT f.DEPARTURE, f.ARRIVAL, f.CURRENCY, count(*) AS pairs, "
    "count(*) FILTER (WHERE f.PRICE_USD IS NOT NULL AND h.PRICE_USD IS NOT NULL) AS priced_pairs "
    "FROM flight_usd f JOIN hotel_usd h ON h.CITY = f.ARRIVAL GROUP BY f.DEPARTURE, f.ARRIVAL, f.CURRENCY",
    "flight_usd", "hotel_usd")

DAILY_TRIP_AVG_SQL = _with_feeds(
    f"SELECT avg(f.price + h.price) AS TOTAL_PRICE, f.departure AS DEPARTURE, f.arrival AS ARRIVAL, "
    f"CAST(epoch_ms(f.update_timestamp // 1000 * 1000) AS DATE) AS ARRIVAL_DATE "
    f"FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival "
    f"GROUP BY f.departure, f.arrival, ARRIVAL_DATE", "flight_quotes", "hotel_quotes")

HOTEL_ATTRIBUTES_SQL = _with_feeds(
    f"SELECT topic_partition, record_offset, {_part(0)} AS hotel_name, {_part(1)} AS rating, "
    f"{_part(2)} AS city, {_part(3)} AS country FROM hotel_quotes", "hotel_quotes")

QUOTE_DATES_SQL = _with_feeds(
    "SELECT topic_partition, record_offset, update_timestamp, update_timestamp // 1000 AS quote_second, "
    "strftime(epoch_ms(update_timestamp // 1000 * 1000), '%Y-%m-%d %H:%M:%S') AS quote_time, "
    "CAST(epoch_ms(update_timestamp // 1000 * 1000) AS DATE) AS quote_date FROM flight_quotes", "flight_quotes")

ROUTE_FARE_STATS_SQL = _with_feeds(
    "SELECT departure, arrival, currency, count(*) AS quotes, count(price) AS priced, min(price) AS min_price, "
    "max(price) AS max_price, avg(price) AS avg_price, stddev_samp(price) AS stddev_price, "
    "count(DISTINCT (airline, flightno)) FILTER (WHERE airline IS NOT NULL AND flightno IS NOT NULL) AS flights "
    "FROM flight_quotes GROUP BY departure, arrival, currency", "flight_quotes")

CURRENCY_MIX_SQL = _with_feeds(
    "SELECT departure, arrival, currency, count(*) AS quotes, "
    "count(*) / sum(count(*)) OVER (PARTITION BY departure, arrival) AS share "
    "FROM flight_quotes GROUP BY departure, arrival, currency", "flight_quotes")

FARE_HISTOGRAM_SQL = _with_feeds(
    "SELECT currency, CAST(floor(price / 50) * 50 AS INTEGER) AS bucket_low, count(*) AS quotes "
    "FROM flight_quotes WHERE price IS NOT NULL GROUP BY currency, bucket_low", "flight_quotes")

DAILY_ROUTE_FARES_SQL = _with_feeds(
    "SELECT departure, arrival, currency, CAST(epoch_ms(update_timestamp // 1000 * 1000) AS DATE) AS quote_date, "
    "count(*) AS quotes, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price "
    "FROM flight_quotes GROUP BY departure, arrival, currency, quote_date", "flight_quotes")

LATEST_QUOTE_SQL = _with_feeds(
    "SELECT airline, flightno, departure, arrival, price, currency, update_timestamp FROM flight_quotes "
    "WHERE update_timestamp IS NOT NULL QUALIFY row_number() OVER (PARTITION BY airline, flightno, departure, "
    "arrival ORDER BY update_timestamp DESC, record_ts DESC, topic_partition DESC, record_offset DESC) = 1",
    "flight_quotes")

UPSERT_LATEST_SQL = (
    "WITH last AS (SELECT msg_key, payload FROM (SELECT DISTINCT * FROM trip_upsert_log) "
    "WHERE msg_key IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_key "
    "ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC) = 1), "
    "obj AS (SELECT msg_key, CASE WHEN json_valid(payload) THEN (CASE WHEN json_type(payload) = 'OBJECT' "
    "THEN payload END) END AS j FROM last WHERE payload IS NOT NULL) "
    "SELECT msg_key, json_extract_string(j, '$.DEPARTURE') AS DEPARTURE, "
    "json_extract_string(j, '$.ARRIVAL') AS ARRIVAL, "
    "TRY_CAST(json_extract_string(j, '$.ARRIVAL_DATE') AS DATE) AS ARRIVAL_DATE, "
    "TRY_CAST(json_extract_string(j, '$.TOTAL_PRICE') AS DOUBLE) AS TOTAL_PRICE FROM obj")


QUOTE_DATE = "CAST(epoch_ms(update_timestamp // 1000 * 1000) AS DATE)"

HOT_CITY_PAIRS_SQL = _with_feeds(
    f"SELECT f.topic_partition, f.record_offset, f.departure, f.arrival, f.currency, {_part(0)} AS hotel_name, "
    f"{_part(1)} AS rating, {_part(3)} AS country, f.price AS flight_price, h.price AS hotel_price, "
    f"f.price + h.price AS trip_price FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival "
    f"AND h.record_ts <= f.record_ts WHERE h.price IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY f.topic_partition, f.record_offset, {_part(0)}, {_part(1)}, {_part(3)} "
    f"ORDER BY h.record_ts DESC, h.topic_partition DESC, h.record_offset DESC) = 1", "flight_quotes", "hotel_quotes")

CHEAPEST_TRIP_HISTORY_SQL = _with_feeds(
    ", pairs AS (SELECT f.DEPARTURE, f.ARRIVAL, f.CURRENCY, greatest(f.record_ts, h.record_ts) AS changed_at, "
    "min(f.PRICE_USD + h.PRICE_USD) AS price FROM flight_usd f JOIN hotel_usd h ON h.CITY = f.ARRIVAL "
    "WHERE f.PRICE_USD + h.PRICE_USD IS NOT NULL GROUP BY ALL), "
    "lows AS (SELECT *, min(price) OVER (PARTITION BY DEPARTURE, ARRIVAL, CURRENCY ORDER BY changed_at "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_price FROM pairs) "
    "SELECT DEPARTURE, ARRIVAL, CURRENCY, changed_at, old_price, price AS TOTAL_PRICE FROM lows "
    "WHERE old_price IS NULL OR price < old_price", "flight_usd", "hotel_usd")

DAILY_CHEAPEST_TRIP_SQL = _with_feeds(
    f"SELECT min(f.price + h.price) AS TOTAL_PRICE, f.departure AS DEPARTURE, f.arrival AS ARRIVAL, "
    f"CAST(epoch_ms(f.update_timestamp // 1000 * 1000) AS DATE) AS ARRIVAL_DATE "
    f"FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival "
    f"GROUP BY f.departure, f.arrival, ARRIVAL_DATE", "flight_quotes", "hotel_quotes")

TRIP_AVG_BY_RATING_SQL = _with_feeds(
    f"SELECT f.departure, f.arrival, {_part(1)} AS rating, count(*) AS pairs, avg(f.price + h.price) AS TOTAL_PRICE "
    f"FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival GROUP BY f.departure, f.arrival, rating",
    "flight_quotes", "hotel_quotes")

CHEAPEST_TRIP_DETAILS_SQL = _with_feeds(
    f"SELECT DISTINCT * FROM (SELECT f.departure, f.arrival, airline, flightno, name_rating_city_country, "
    f"f.price + h.price AS trip_price FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival "
    f"WHERE f.price + h.price IS NOT NULL "
    f"QUALIFY rank() OVER (PARTITION BY f.departure, f.arrival ORDER BY f.price + h.price) = 1)",
    "flight_quotes", "hotel_quotes")

PRICE_CHANGE_EVENTS_SQL = _with_feeds(
    "SELECT airline, flightno, departure, arrival, update_timestamp, old_price, price AS new_price, record_offset, "
    "topic_partition FROM (SELECT *, lag(price) OVER (PARTITION BY airline, flightno, departure, arrival "
    "ORDER BY update_timestamp, record_ts, topic_partition, record_offset) AS old_price FROM flight_quotes "
    "WHERE update_timestamp IS NOT NULL AND price IS NOT NULL) WHERE old_price <> price", "flight_quotes")

TOP_CHEAPEST_ROUTES_SQL = _with_feeds(
    "SELECT departure, currency, row_number() OVER (PARTITION BY departure, currency ORDER BY avg_price, arrival) AS rank, "
    "arrival, avg_price FROM (SELECT departure, arrival, currency, avg(price) AS avg_price FROM flight_quotes "
    "GROUP BY ALL) WHERE arrival IS NOT NULL AND avg_price IS NOT NULL QUALIFY rank <= 5", "flight_quotes")

FARE_ROLLUP_SQL = _with_feeds(" UNION ALL ".join(
    f"SELECT {level} AS level, {columns}, count(*) AS quotes, count(price) AS priced, avg(price) AS avg_price "
    f"FROM flight_quotes {group}" for level, columns, group in (
        (0, "currency, departure, arrival", "GROUP BY currency, departure, arrival"),
        (1, "currency, departure, NULL", "GROUP BY currency, departure"),
        (2, "currency, NULL, NULL", "GROUP BY currency"), (3, "NULL, NULL, NULL", ""))), "flight_quotes")

AIRLINE_FARE_SUMMARY_SQL = _with_feeds(
    ", main AS (SELECT airline, currency, avg(price) AS avg_price_main FROM flight_quotes WHERE currency IS NOT NULL "
    "GROUP BY airline, currency QUALIFY row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, currency) = 1), "
    "every AS (SELECT airline, count(*) AS quotes, count(DISTINCT flightno) AS flights, count(DISTINCT (departure, arrival)) "
    "FILTER (WHERE departure IS NOT NULL AND arrival IS NOT NULL) AS routes FROM flight_quotes GROUP BY airline) "
    "SELECT every.*, main.currency AS main_currency, avg_price_main FROM every "
    "LEFT JOIN main ON every.airline IS NOT DISTINCT FROM main.airline", "flight_quotes")

SLIDING_AVG_FARE_SQL = _with_feeds(
    "SELECT epoch_ms(pane - k * 21600000) AS window_start, epoch_ms(pane - k * 21600000 + 86400000) AS window_end, "
    "departure, arrival, currency, count(*) AS quotes, avg(price) AS avg_price "
    "FROM (SELECT *, update_timestamp // 21600000 * 21600000 AS pane FROM flight_quotes WHERE update_timestamp IS NOT NULL), "
    "(SELECT unnest([0, 1, 2, 3]) AS k) GROUP BY ALL", "flight_quotes")

REOPENED_DAYS_SQL = _with_feeds(
    f"SELECT quote_date, count(*) AS quotes, count(*) FILTER (WHERE days > 0) AS late_quotes, "
    f"greatest(max(days), 0) AS max_days_late FROM (SELECT {QUOTE_DATE} AS quote_date, "
    f"date_diff('day', {QUOTE_DATE}, CAST(record_ts AS DATE)) AS days FROM flight_quotes "
    f"WHERE update_timestamp IS NOT NULL) GROUP BY quote_date", "flight_quotes")

FEED_LAG_STATS_SQL = _with_feeds(" UNION ALL ".join(
    f"SELECT '{FEEDS[feed].table}' AS topic, record_date, count(*) AS messages, quantile_disc(lag_ms, 0.5) AS p50_lag_ms, "
    f"quantile_disc(lag_ms, 0.99) AS p99_lag_ms, max(lag_ms) AS max_lag_ms, "
    f"avg(CASE WHEN lag_ms > 3600000 THEN 1.0 ELSE 0.0 END) AS late_share FROM (SELECT CAST(record_ts AS DATE) AS record_date, "
    f"epoch_ms(record_ts) - update_timestamp AS lag_ms FROM {feed} WHERE update_timestamp IS NOT NULL) GROUP BY record_date"
    for feed in ("flight_quotes", "hotel_quotes")), "flight_quotes", "hotel_quotes")

HOURLY_FEED_VOLUME_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS topic, date_trunc('hour', record_ts) AS hour, "
    f"count(DISTINCT (topic_partition, record_offset)) AS records, count(*) AS table_rows FROM {table} GROUP BY hour"
    for table in (*(s.table for s in FEEDS.values()), "trip_upsert_log"))

UNMATCHED_ARRIVALS_SQL = _with_feeds(
    f"SELECT arrival, count(*) AS quotes FROM flight_quotes WHERE arrival NOT IN (SELECT {_part(2)} FROM hotel_quotes "
    f"WHERE {_part(2)} IS NOT NULL) GROUP BY arrival", "flight_quotes", "hotel_quotes")

UNMATCHED_HOTEL_CITIES_SQL = _with_feeds(
    f"SELECT {_part(2)} AS place, count(*) AS quotes, count(DISTINCT {_part(0)}) AS hotels FROM hotel_quotes "
    f"WHERE {_part(2)} NOT IN (SELECT arrival FROM flight_quotes WHERE arrival IS NOT NULL) GROUP BY place",
    "flight_quotes", "hotel_quotes")

HOTEL_PRICE_BY_CITY_RATING_SQL = _with_feeds(
    f"SELECT {_part(2)} AS place, {_part(1)} AS rating, count(*) AS quotes, count(DISTINCT {_part(0)}) AS hotels, "
    f"min(price), max(price), avg(price) FROM hotel_quotes GROUP BY place, rating", "hotel_quotes")

BREAKFAST_PREMIUM_SQL = _with_feeds(
    f"SELECT *, with_breakfast - without_breakfast AS premium FROM (SELECT {_part(2)} AS place, count(*) AS quotes, "
    f"avg(price) FILTER (WHERE breakfast_included) AS with_breakfast, "
    f"avg(price) FILTER (WHERE NOT breakfast_included) AS without_breakfast FROM hotel_quotes "
    f"WHERE breakfast_included IS NOT NULL AND price IS NOT NULL GROUP BY place)", "hotel_quotes")

CHEAPEST_HOTEL_PER_CITY_SQL = _with_feeds(
    f"SELECT DISTINCT * FROM (SELECT {_part(2)} AS place, name_rating_city_country, {_part(0)} AS hotel_name, price "
    f"FROM hotel_quotes WHERE price IS NOT NULL QUALIFY rank() OVER (PARTITION BY {_part(2)} ORDER BY price) = 1)",
    "hotel_quotes")


LIVE_JOIN_SQL = _with_feeds(
    "SELECT f.DEPARTURE, f.ARRIVAL, min(f.PRICE_USD + h.PRICE_USD) AS LOW_PRICE, max(f.PRICE_USD + h.PRICE_USD) AS HIGH_PRICE, "
    "f.CURRENCY FROM flight_usd f JOIN hotel_usd h ON h.CITY = f.ARRIVAL GROUP BY f.DEPARTURE, f.ARRIVAL, f.CURRENCY "
    "HAVING max(f.PRICE_USD + h.PRICE_USD) < 2000", "flight_usd", "hotel_usd")


def _drift(spec: FeedSpec) -> str:
    expected = {"string": "string", "boolean": "boolean"}
    declared = ", ".join(f"('{name}', '{expected.get(kind, 'number')}')" for name, kind in spec.fields)
    return f"""
    SELECT '{spec.table}' AS topic, day AS record_date, coalesce(k, name) AS field, kind AS json_type, name IS NOT NULL AS declared,
           count(*) AS messages
    FROM (WITH m AS (SELECT CAST(record_ts AS DATE) AS day, payload AS j FROM (SELECT DISTINCT * FROM {spec.table})
                     WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
               declared(name, expected) AS (VALUES {declared}),
               found AS (SELECT day, k, CASE json_type(j -> ('/' || replace(replace(k, '~', '~0'), '/', '~1')))
                                         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                                         WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
                         FROM (SELECT day, j, unnest(json_keys(j)) AS k FROM m))
          SELECT day, k, name, kind FROM found LEFT JOIN declared ON k = name WHERE name IS NULL OR kind NOT IN ('null', expected)
          UNION ALL
          SELECT day, NULL, name, 'missing' FROM m, declared WHERE NOT list_contains(json_keys(j), name))
    GROUP BY ALL"""


FEED_SCHEMA_DRIFT_SQL = " UNION ALL ".join(map(_drift, FEEDS.values()))

CHEAPEST_RETURN_TRIP_SQL = _with_feeds(
    ", f AS (SELECT *, CASE WHEN regexp_full_match(FLIGHTTIME, '\\d{4}-\\d\\d-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d{1,6})?') "
    "THEN TRY_CAST(left(FLIGHTTIME, 10) AS DATE) END AS day FROM flight_usd), "
    "low AS (SELECT CITY, min(PRICE_USD) AS room FROM hotel_usd GROUP BY CITY), "
    "trips AS (SELECT o.DEPARTURE, o.ARRIVAL, o.CURRENCY, CAST(b.day - o.day AS INTEGER) AS nights, o.day AS outbound_date, "
    "CAST(o.PRICE_USD AS BIGINT) + b.PRICE_USD + (b.day - o.day) * room AS total FROM f o JOIN f b ON b.DEPARTURE = o.ARRIVAL "
    "AND b.ARRIVAL = o.DEPARTURE AND b.CURRENCY = o.CURRENCY AND b.day - o.day BETWEEN 1 AND 14 JOIN low ON CITY = o.ARRIVAL) "
    "SELECT DEPARTURE, ARRIVAL, CURRENCY, nights, min(outbound_date) AS outbound_date, min(total) AS TOTAL_PRICE FROM "
    "(SELECT *, min(total) OVER (PARTITION BY DEPARTURE, ARRIVAL, CURRENCY, nights) AS best FROM trips) WHERE total = best "
    "GROUP BY DEPARTURE, ARRIVAL, CURRENCY, nights", "flight_usd", "hotel_usd")

_ON_DAY = "BETWEEN TIMESTAMPTZ '2026-02-10 00:00:00+00' AND TIMESTAMPTZ '2026-02-10 23:59:59.999999+00'"
WITHDRAW_QUOTES_SQL = _with_feeds(
    f", pairs AS (SELECT f.departure AS DEPARTURE, f.arrival AS ARRIVAL, CAST(epoch_ms(f.update_timestamp // 1000 * 1000) AS DATE) AS "
    f"ARRIVAL_DATE, f.price + h.price AS price, f.record_ts {_ON_DAY} OR h.record_ts {_ON_DAY} AS gone "
    f"FROM flight_quotes f JOIN hotel_quotes h ON {_part(2)} = f.arrival) "
    "SELECT DEPARTURE, ARRIVAL, ARRIVAL_DATE, CASE WHEN bool_and(gone) THEN 'delete' ELSE 'update' END AS op, avg(price) AS old_price, "
    "avg(price) FILTER (WHERE NOT gone) AS new_price FROM pairs GROUP BY ALL HAVING bool_or(gone)", "flight_quotes", "hotel_quotes")

FLIGHT_QUOTE_SESSIONS_SQL = _with_feeds(
    ", gaps AS (SELECT *, coalesce(update_timestamp::HUGEINT - lag(update_timestamp) OVER w <= 1800000, false) AS same "
    "FROM flight_quotes WHERE update_timestamp IS NOT NULL "
    "WINDOW w AS (PARTITION BY airline, flightno, departure, arrival ORDER BY update_timestamp, topic_partition, record_offset)), "
    "numbered AS (SELECT *, count(*) FILTER (WHERE NOT same) OVER (PARTITION BY airline, flightno, departure, arrival "
    "ORDER BY update_timestamp, topic_partition, record_offset) AS session FROM gaps) "
    "SELECT airline, flightno, departure, arrival, min(update_timestamp), max(update_timestamp), count(*), min(price), max(price) "
    "FROM numbered GROUP BY airline, flightno, departure, arrival, session", "flight_quotes")

_DISTINCT_QUOTES = (
    ", quotes AS (SELECT * FROM flight_quotes QUALIFY row_number() OVER (PARTITION BY airline, flightno, departure, arrival, "
    "price, currency, update_timestamp ORDER BY record_ts, topic_partition, record_offset) = 1) ")

FARE_STANDING_SQL = _with_feeds(
    _DISTINCT_QUOTES + "SELECT q.topic_partition, q.record_offset, q.departure, q.arrival, q.currency, q.price, q.update_timestamp, "
    "count(p.price), count(*) FILTER (WHERE p.price < q.price), count(*) FILTER (WHERE p.price = q.price) "
    "FROM quotes q LEFT JOIN quotes p ON p.departure IS NOT DISTINCT FROM q.departure "
    "AND p.arrival IS NOT DISTINCT FROM q.arrival AND p.currency IS NOT DISTINCT FROM q.currency AND p.price IS NOT NULL "
    "AND q.update_timestamp::HUGEINT - p.update_timestamp BETWEEN 1 AND 2592000000 "
    "WHERE q.price IS NOT NULL AND q.update_timestamp IS NOT NULL GROUP BY ALL", "flight_quotes")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {
        "decode_flight_usd": DECODE_FLIGHT_USD_SQL,
        "decode_hotel_usd": DECODE_HOTEL_USD_SQL,
        "decode_flight_quotes": DECODE_FLIGHT_QUOTES_SQL,
        "decode_hotel_quotes": DECODE_HOTEL_QUOTES_SQL,
        "quarantine_messages": QUARANTINE_SQL,
        "feed_quality_report": FEED_QUALITY_SQL,
        "quote_listing": QUOTE_LISTING_SQL,
        "stream_quote_listing": QUOTE_LISTING_SQL,
        "avg_fare": AVG_FARE_SQL,
        "stream_avg_fare": AVG_FARE_SQL,
        "cheapest_trip": CHEAPEST_TRIP_SQL,
        "stream_cheapest_trip": CHEAPEST_TRIP_SQL,
        "trip_pairs": TRIP_PAIRS_SQL,
        "stream_trip_pairs": TRIP_PAIRS_SQL,
        "trip_pair_counts": TRIP_PAIR_COUNTS_SQL,
        "daily_trip_avg": DAILY_TRIP_AVG_SQL,
        "stream_daily_trip_avg": DAILY_TRIP_AVG_SQL,
        "hotel_attributes": HOTEL_ATTRIBUTES_SQL,
        "quote_dates": QUOTE_DATES_SQL,
        "route_fare_stats": ROUTE_FARE_STATS_SQL,
        "currency_mix_per_route": CURRENCY_MIX_SQL,
        "fare_histogram": FARE_HISTOGRAM_SQL,
        "daily_route_fares": DAILY_ROUTE_FARES_SQL,
        "latest_quote_per_flight": LATEST_QUOTE_SQL,
        "stream_latest_quote_per_flight": LATEST_QUOTE_SQL,
        "upsert_latest": UPSERT_LATEST_SQL,
        "hot_city_pairs": HOT_CITY_PAIRS_SQL,
        "cheapest_trip_history": CHEAPEST_TRIP_HISTORY_SQL,
        "daily_cheapest_trip": DAILY_CHEAPEST_TRIP_SQL,
        "trip_avg_by_rating": TRIP_AVG_BY_RATING_SQL,
        "cheapest_trip_details": CHEAPEST_TRIP_DETAILS_SQL,
        "price_change_events": PRICE_CHANGE_EVENTS_SQL,
        "top_cheapest_routes": TOP_CHEAPEST_ROUTES_SQL,
        "fare_rollup": FARE_ROLLUP_SQL,
        "airline_fare_summary": AIRLINE_FARE_SUMMARY_SQL,
        "sliding_avg_fare_window": SLIDING_AVG_FARE_SQL,
        "reopened_days": REOPENED_DAYS_SQL,
        "feed_lag_stats": FEED_LAG_STATS_SQL,
        "hourly_feed_volume": HOURLY_FEED_VOLUME_SQL,
        "unmatched_arrivals": UNMATCHED_ARRIVALS_SQL,
        "unmatched_hotel_cities": UNMATCHED_HOTEL_CITIES_SQL,
        "hotel_price_by_city_rating": HOTEL_PRICE_BY_CITY_RATING_SQL,
        "breakfast_premium": BREAKFAST_PREMIUM_SQL,
        "cheapest_hotel_per_city": CHEAPEST_HOTEL_PER_CITY_SQL,
        "stream_upsert_latest": UPSERT_LATEST_SQL,
        "live_join_sql": LIVE_JOIN_SQL,
        "feed_schema_drift": FEED_SCHEMA_DRIFT_SQL,
        "cheapest_return_trip": CHEAPEST_RETURN_TRIP_SQL,
        "withdraw_quotes": WITHDRAW_QUOTES_SQL,
        "flight_quote_sessions": FLIGHT_QUOTE_SESSIONS_SQL,
        "fare_standing": FARE_STANDING_SQL,
    }
