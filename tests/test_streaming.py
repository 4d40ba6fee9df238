"""Streaming jobs reach the batch reports' results across a stop and a restart."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from patrolscope.plans import distances
from patrolscope.sources import catalog
from patrolscope.sources.sinks import read_table
from patrolscope.sources.typed import type_incidents
from patrolscope.streaming import jobs as stream_jobs
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return os.path.join(data_root, "odd")


def _land_and_run(spark, odd, scratch_dir, start):
    """Lands the odd incidents in three loaded_at slices, running the job after the first and the last."""
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    landing, table, checkpoint = (os.path.join(run, p) for p in ("landing", "table", "checkpoint"))
    raw = catalog.raw_incidents(spark, odd)
    secs = F.unix_seconds("loaded_at")
    cuts = raw.select(secs.alias("s")).approxQuantile("s", [1 / 3, 2 / 3], 0.0)
    raw.where(secs < cuts[0]).write.mode("append").parquet(landing)
    start(landing, table, checkpoint).awaitTermination()
    raw.where((secs >= cuts[0]) & (secs < cuts[1])).write.mode("append").parquet(landing)
    raw.where(secs >= cuts[1]).write.mode("append").parquet(landing)
    start(landing, table, checkpoint).awaitTermination()
    return table


def test_assigned_distance_stream(spark, odd, scratch_dir):
    st = catalog.stations(spark, odd)
    t = _land_and_run(spark, odd, scratch_dir, lambda l, tb, c: stream_jobs.assigned_distances_stream(spark, l, st, tb, c))
    want = distances.incident_assigned_distance(catalog.incidents(spark, odd), st).collect()
    assert_same_rows(spark.read.parquet(t).collect(), want)


def test_corrections_in_any_order(spark, scratch_dir):
    # Made-up reports: (number, area, status, day on which it was loaded), newest first.
    rows = [(1, 3, "AA", 9), (2, None, None, 1), (1, 3, "IC", 2), (3, 3, "IC", 5), (3, 4, "IC", 5), (1, 3, "IC", 2)]
    table = spark.createDataFrame(rows, "dr_no long, area int, status string, day int")
    table = table.withColumn("loaded_at", F.timestamp_seconds(F.col("day") * 86_400))
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    for day in (9, 1, 5, 2):
        table.where(F.col("day") == day).drop("day").coalesce(1).write.mode("append").parquet(f"{run}/landing")
        stream_jobs.corrected_counts_stream(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint").awaitTermination()
    found = {tuple(r) for r in read_table(spark, f"{run}/table").collect()}
    assert found == {(3, "AA", 1), (None, None, 1), (4, "IC", 1)}


def test_a_wider_schema_keeps_extra_columns(spark, odd, scratch_dir):
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    raw = catalog.raw_incidents(spark, odd).limit(20).withColumn("beat", F.lit(7))
    raw.write.parquet(f"{run}/landing")
    stream_jobs.load_incidents_stream(spark, f"{run}/landing", f"{run}/table", f"{run}/checkpoint", schema=raw.schema).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{run}/table").collect(), type_incidents(raw).collect())


def test_watermarked_daily_counts(spark, odd, scratch_dir):
    t = _land_and_run(
        spark, odd, scratch_dir, lambda l, tb, c: stream_jobs.daily_counts_watermarked_stream(spark, l, tb, c)
    )
    got = spark.read.parquet(t)
    inc = type_incidents(catalog.raw_incidents(spark, odd))
    exact = inc.where(F.col("date_occ").isNotNull()).groupBy(F.col("date_occ").alias("day")).count()
    joined = got.join(exact, "day", "left").collect()
    assert joined, "no day was closed"
    # A closed day never counts more than the day really has; late reports may be dropped.
    assert all(r["incident_count"] <= r["count"] for r in joined)
    assert len({r["day"] for r in joined}) == len(joined)


def test_watermark_closes_days_with_exact_counts(spark, scratch_dir):
    import datetime as dt

    from patrolscope.sources.schemas import RAW_INCIDENTS

    # Made-up reports: day k has k % 3 + 1 rows, loaded in occurrence order, none late.
    start = dt.date(2015, 1, 1)
    rows = []
    for k in range(90):
        day = start + dt.timedelta(days=k)
        text = day.strftime("%m/%d/%Y") + " 12:00:00 AM"
        loaded = dt.datetime.combine(day, dt.time(12))
        for j in range(k % 3 + 1):
            rows.append({"dr_no": k * 10 + j, "date_rptd": text, "date_occ": text, "loaded_at": loaded})
    names = [f.name for f in RAW_INCIDENTS.fields]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_INCIDENTS)
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    landing, table, checkpoint = (os.path.join(run, p) for p in ("landing", "table", "checkpoint"))
    first = df.where(F.col("date_occ") < "02/10/2015")
    rest = df.where(F.col("date_occ") >= "02/10/2015")
    first.coalesce(1).write.parquet(landing + "/a")
    rest.coalesce(1).write.parquet(landing + "/b")

    def start_query():
        return stream_jobs.daily_counts_watermarked_stream(spark, landing + "/*", table, checkpoint, max_files_per_trigger=1)

    start_query().awaitTermination()
    got = {r.day: r.incident_count for r in spark.read.parquet(table).collect()}
    # After the first file (days up to Feb 9), days ending by Jan 10 are closed, at least.
    assert {start + dt.timedelta(days=k) for k in range(9)} <= set(got)
    for day, n in got.items():
        assert n == (day - start).days % 3 + 1
    last = start + dt.timedelta(days=89)
    assert all(day + dt.timedelta(days=1) <= last - dt.timedelta(days=30) for day in got)


def test_a_new_checkpoint_goes_on_with_the_same_tables(spark, odd, scratch_dir):
    raw = catalog.raw_incidents(spark, odd)
    merged, counts = os.path.join(scratch_dir, "again-merged"), os.path.join(scratch_dir, "again-counts")
    parts = [raw.where("dr_no % 2 = 0"), raw.where("dr_no % 2 = 1")]
    for n, part in enumerate(parts):
        landing = os.path.join(scratch_dir, f"again-landing{n}")
        part.write.parquet(landing)
        for table, start in ((merged, stream_jobs.latest_report_upsert_stream), (counts, stream_jobs.monthly_counts_stream)):
            start(spark, landing, table, os.path.join(scratch_dir, f"again-{os.path.basename(table)}{n}")).awaitTermination()
    assert read_table(spark, merged).count() == raw.select("dr_no").distinct().count()
    assert read_table(spark, counts).selectExpr("sum(incident_count)").first()[0] == parts[1].count()


def test_closed_days_do_not_depend_on_the_time_zone(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "zones-landing")
    catalog.raw_incidents(spark, odd).write.parquet(landing)
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            table = os.path.join(scratch_dir, f"zones-{name.replace('/', '-')}")
            stream_jobs.daily_counts_watermarked_stream(spark, landing, table, table + "-checkpoint").awaitTermination()
            found.append(sorted((str(r.day), r.incident_count) for r in spark.read.parquet(table).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] and found[0]
