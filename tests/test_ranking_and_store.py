"""Distributed positions against a brute-force ranking; versioned table publication."""

from __future__ import annotations

import os
from zonescore.sources.store import latest_version, publish, read_latest


def test_publish_keeps_previous_version_until_a_new_one_commits(spark, scratch):
    location = os.path.join(scratch, "table")
    assert latest_version(spark, location) is None
    first = spark.createDataFrame([(1,)], "x int")
    publish(first, location, version="version-00000000000000000001")
    os.makedirs(os.path.join(location, "version-00000000000000000009"))
    with open(os.path.join(location, "version-00000000000000000009", "part-0.parquet"), "w") as f:
        f.write("partial")
    assert read_latest(spark, location, first.schema).collect()[0]["x"] == 1
    publish(spark.createDataFrame([(2,)], "x int"), location, version="version-00000000000000000002")
    assert read_latest(spark, location, first.schema).collect()[0]["x"] == 2
    older = read_latest(spark, location, first.schema, before="version-00000000000000000002")
    assert older.collect()[0]["x"] == 1


def test_republishing_a_version_replaces_it_whole(spark, scratch):
    location = os.path.join(scratch, "table")
    schema = "x int"
    publish(spark.createDataFrame([(1,), (2,)], schema), location, version="version-1")
    publish(spark.createDataFrame([(3,)], schema), location, version="version-1")
    assert [r["x"] for r in read_latest(spark, location, spark.createDataFrame([], schema).schema).collect()] == [3]
