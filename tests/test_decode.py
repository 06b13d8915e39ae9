"""Decoding rules: strict JSON objects, numeric coercion, booleans, quarantine reasons."""

from helpers import records

from farewatch.sources.decode import FLIGHT_QUOTES, HOTEL_QUOTES, HOTEL_USD, bad_messages, decode_records


def _decode(spark, spec, payloads):
    recs = records(spark, payloads)
    good = {r["record_offset"]: r.asDict() for r in decode_records(recs, spec).collect()}
    bad = {r["record_offset"]: r["reason"] for r in bad_messages(recs, spec).collect()}
    return good, bad


def test_numbers_strings_and_bad_values(spark):
    payloads = [
        '{"CITY": "PARIS", "PRICE_USD": 120, "CURRENCY": "USD"}',
        '{"CITY": "PARIS", "PRICE_USD": "120", "CURRENCY": "USD"}',
        '{"CITY": "PARIS", "PRICE_USD": 120.7, "CURRENCY": "USD"}',
        '{"CITY": "PARIS", "PRICE_USD": "-12.9"}',
        '{"CITY": " Paris ", "price_usd": 5}',
        '{"CITY": "PARIS", "PRICE_USD": "n/a"}',
        '{"CITY": "PARIS", "PRICE_USD": "12,5"}',
        '{"CITY": "PARIS", "PRICE_USD": ""}',
        '{"CITY": "PARIS", "PRICE_USD": 3000000000}',
        '{"CITY": "PARIS", "PRICE_USD": true}',
        '{"CITY": "PARIS", "PRICE_USD": null, "extra": {"deep": [1, 2]}}',
        '  {"CITY": "OSLO", "PRICE_USD": 7}\n',
    ]
    good, bad = _decode(spark, HOTEL_USD, payloads)
    assert good[0]["PRICE_USD"] == 120 and good[1]["PRICE_USD"] == 120 and good[2]["PRICE_USD"] == 120
    assert good[3]["PRICE_USD"] == -12 and good[3]["CURRENCY"] is None
    assert good[4]["CITY"] == " Paris " and good[4]["PRICE_USD"] is None
    assert good[10]["PRICE_USD"] is None and good[11]["PRICE_USD"] == 7
    assert bad == {5: "bad_value", 6: "bad_value", 7: "bad_value", 8: "bad_value", 9: "bad_value"}


def test_not_objects(spark):
    payloads = [None, "", "null", "[]", "42", '"quote"', '{"CITY": "PA', "{}x", "{'CITY': 'X'}",
                '{"PRICE_USD": NaN}', "{}"]
    good, bad = _decode(spark, HOTEL_USD, payloads)
    assert set(good) == {10}
    assert all(bad[i] == "not_object" for i in range(10))


def test_breakfast_and_bigint(spark):
    payloads = [
        {"name_rating_city_country": "A_4_X_Y", "price": 10.5, "breakfast_included": v,
         "update_timestamp": ts}
        for v, ts in [("true", 1), ("TRUE", "2"), (" true", 3.9), (True, None), ("false", 5), ("yes", 6),
                      ("1", 7), (False, 8), (None, 9)]
    ]
    good, bad = _decode(spark, HOTEL_QUOTES, payloads)
    assert not bad
    flags = [good[i]["breakfast_included"] for i in range(9)]
    assert flags == [True, True, True, True, False, False, False, False, None]
    assert [good[i]["update_timestamp"] for i in range(4)] == [1, 2, 3, None]


def test_repeated_records_decode_once(spark):
    recs = records(spark, ['{"airline": "A", "flightno": 1}'] * 2)
    recs = recs.union(recs.limit(1))  # an export copy of record 0
    out = decode_records(recs, FLIGHT_QUOTES).collect()
    assert sorted(r["record_offset"] for r in out) == [0, 1]
