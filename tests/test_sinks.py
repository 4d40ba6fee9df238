"""Versioned result tables: every write adds a version, readers take the newest complete one."""

from __future__ import annotations

import os

from patrolscope.sources.sinks import committed_versions, latest_version_path, read_table, write_table, write_version


def test_versions_accumulate_and_newest_wins(spark, scratch_dir):
    table = os.path.join(scratch_dir, "versions")
    write_version(spark.createDataFrame([(1,)], "x int"), table, 5)
    write_version(spark.createDataFrame([(2,)], "x int"), table, 7)
    assert [v for v, _ in committed_versions(spark, table)] == [5, 7]
    assert [r.x for r in read_table(spark, table).collect()] == [2]
    assert latest_version_path(spark, table, before=7).endswith(os.path.basename(committed_versions(spark, table)[0][1]))


def test_incomplete_versions_are_ignored(spark, scratch_dir):
    table = os.path.join(scratch_dir, "incomplete")
    write_version(spark.createDataFrame([(1,)], "x int"), table, 1)
    # A folder without a commit marker, as a failed write would leave it.
    os.makedirs(os.path.join(table, "v000000000000009-partial"))
    assert [v for v, _ in committed_versions(spark, table)] == [1]
    assert [r.x for r in read_table(spark, table).collect()] == [1]


def test_write_table_returns_rows_even_when_empty(spark, scratch_dir):
    table = os.path.join(scratch_dir, "empty")
    got = write_table(spark.createDataFrame([], "x int, y string"), table)
    assert got.count() == 0 and got.columns == ["x", "y"]
