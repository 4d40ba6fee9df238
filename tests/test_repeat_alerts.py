"""Alerts for repeated incidents at a point, across a stop and a restart."""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import functions as F

from patrolscope.sources import catalog
from patrolscope.streaming import jobs as stream_jobs


def test_stream_misses_no_burst_and_repeats_no_alert(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    raw = catalog.raw_incidents(spark, source)
    half = raw.select(F.unix_seconds("loaded_at").alias("s")).approxQuantile("s", [0.5], 0.0)[0]
    for part in (F.unix_seconds("loaded_at") < half, F.unix_seconds("loaded_at") >= half):
        raw.where(part).write.mode("append").parquet(landing)
        # Nothing is too late, so that the alerts can be compared with all reports.
        stream_jobs.repeat_alerts_stream(spark, landing, table, checkpoint, lateness="10000 days").awaitTermination()
    alerts, reports = defaultdict(list), defaultdict(set)
    for row in spark.read.parquet(table).collect():
        alerts[row.lat, row.lon].append(row.day.toordinal())
    on_time = "lat <> 0 and lon <> 0 and dr_no is not null and date_occ is not null and date_occ <= date_add(to_date(loaded_at), 1)"
    for row in catalog.incidents(spark, source).where(on_time).select("lat", "lon", "date_occ", "dr_no").collect():
        reports[row.lat, row.lon].add((row.date_occ.toordinal(), row.dr_no))
    assert alerts
    for point, rows in reports.items():
        days = sorted(alerts[point])
        assert all(later - day >= 14 for day, later in zip(days, days[1:]))
        for day in {day for day, _ in rows}:
            enough = len({number for other, number in rows if day - 14 < other <= day}) >= 3
            assert enough or day not in days
            assert not enough or any(abs(day - other) < 14 for other in days)
