"""Every job with reference SQL equals that SQL (DuckDB) on the stored feeds."""

import os

import pytest
from compare import diff, duck

from farewatch.plans import batch, streams
from farewatch.plans.oracles import reference_sql

JOBS = {name: getattr(batch, name, None) or getattr(streams, name) for name in reference_sql()}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.startswith("stream_")))
def test_matches_reference(spark, data_root, data, name):
    data_dir = os.path.join(data_root, data)
    got = [tuple(r) for r in JOBS[name](spark, data_dir).collect()]
    want = duck(data_dir).execute(reference_sql()[name]).fetchall()
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
