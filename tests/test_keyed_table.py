"""The stored keyed table: partial rewrites, repeated and late loads, interrupted changes."""

import os

import pytest

from farewatch.operators.keyed_table import KeyedTable

SCHEMA = "k string, j int, at int, v string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def content(table, **options):
    return sorted(((r.k or "", r.j, r.at, r.v) for r in table.read(**options).collect()), key=str)


def data_files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) if "data=" in d for f in names if f.endswith(".parquet")}


def test_small_changes_leave_most_files_alone(spark, scratch):
    table = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"], buckets=16)
    table.upsert(frame(spark, [(f"k{i}", None, 1, "old") for i in range(200)]))
    before = data_files(scratch)
    table.upsert(frame(spark, [("k7", None, 2, "new"), (None, None, 2, "null key")]))
    assert before <= data_files(scratch) and len(data_files(scratch)) - len(before) <= 2
    again = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"])  # the stored number of buckets counts
    found = content(again)
    assert len(found) == 201 and ("k7", None, 2, "new") in found and ("", None, 2, "null key") in found
    assert ("k7", None, 1, "old") in content(again, before=1)


def test_merge_ignores_older_and_repeated_rows(spark, scratch):
    table = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"])
    loads = [[("a", 1, 5, "five"), ("a", 1, 3, "three"), ("b", None, 1, None)], [("a", 1, 4, "four"), ("b", None, 2, "two")]]
    for load in loads:
        table.merge(frame(spark, load), "at")
    state, files = content(table), data_files(scratch)
    assert state == [("a", 1, 5, "five"), ("b", None, 2, "two")]
    for load in loads:
        assert table.merge(frame(spark, load), "at").count() == 0
    assert content(table) == state and data_files(scratch) == files


def test_an_interrupted_change_neither_shows_nor_blocks(spark, scratch):
    table = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"])
    table.upsert(frame(spark, [("a", 1, 1, "x")]))
    os.makedirs(scratch + "/t/data=1/bucket=3")  # left by a change that never got to its list of places
    os.makedirs(scratch + "/t/changes=2")
    assert content(table) == [("a", 1, 1, "x")]
    table.upsert(frame(spark, [("a", 1, 2, "y")]))
    assert content(table) == [("a", 1, 2, "y")] and table.version() == 3


def test_a_numbered_change_can_be_repeated(spark, scratch):
    for attempt in range(2):
        table = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"])
        if not attempt:
            table.upsert(frame(spark, [("a", 1, 1, "x")]), version=0)
        count = table.read(before=1).count()
        table.upsert(frame(spark, [("b", 1, 1, str(count))]), version=1)
        assert content(table) == [("a", 1, 1, "x"), ("b", 1, 1, "1")]


def test_superseded_files_are_deleted(spark, scratch):
    table = KeyedTable(spark, scratch + "/t", SCHEMA, ["k", "j"], buckets=2)
    for i in range(6):
        table.upsert(frame(spark, [(f"k{j}", 0, i, "x") for j in range(20)]))
    assert len(data_files(scratch)) == 4 and content(table, before=5)[0][2] == 4
