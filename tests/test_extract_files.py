"""Extracts as they may lie in a folder: part files that differ in columns, and CSV."""

from __future__ import annotations

from pyspark.sql import functions as F
from tests.helpers import assert_same_rows

from patrolscope import jobs
from patrolscope.operators.joins import with_zip
from patrolscope.sources import catalog
from patrolscope.sources.extracts import LINE_BREAKS
from patrolscope.sources.sinks import read_table
from patrolscope.sources.typed import type_incidents


def test_columns_that_only_some_part_files_have(spark, data_root, tmp_path):
    raw = catalog.raw_incidents(spark, f"{data_root}/sf0.001")
    folder = str(tmp_path / "incidents.parquet")
    raw.drop("weapon_used_cd", "weapon_desc").coalesce(1).write.mode("append").parquet(folder)
    raw.coalesce(1).write.mode("append").parquet(folder)
    both = catalog.raw_incidents(spark, str(tmp_path))
    assert both.count() == 2 * raw.count()
    assert both.where("weapon_used_cd is not null").count() == raw.where("weapon_used_cd is not null").count() > 0


def test_part_files_whose_column_types_differ(spark, data_root, tmp_path):
    raw = catalog.raw_incidents(spark, f"{data_root}/sf0.001").limit(60)
    folder = str(tmp_path / "incidents.parquet")
    kinds = [
        {},
        {"area": F.col("area").cast("long"), "beat": F.lit(1)},
        {"time_occ": F.expr("try_cast(trim(time_occ) as int)"), "beat": F.lit("north")},
        {"area": F.lit("not a number"), "lat": F.col("lat").cast("string")},
        {},
    ]
    for changed in kinds:
        raw.withColumns(changed).coalesce(1).write.mode("append").parquet(folder) if changed else raw.coalesce(1).write.mode("append").parquet(folder)
    typed = jobs.load_incidents(spark, str(tmp_path), str(tmp_path / "out"))
    assert typed.count() == 5 * raw.count()
    assert typed.schema["area"].dataType.simpleString() == "int" and typed.schema["lat"].dataType.simpleString() == "double"
    known = raw.where("area is not null").count()
    assert typed.where("area is not null").count() == 4 * known
    assert {r.beat for r in typed.select("beat").distinct().collect()} == {None, "1", "north"}
    want = type_incidents(raw).groupBy("time_occ").count().withColumn("count", F.col("count") * 5)
    assert_same_rows(typed.groupBy("time_occ").count().collect(), want.collect())


def test_large_csv_files_are_split_where_values_have_no_line_breaks(spark, tmp_path):
    spark.range(20_000).selectExpr("id as dr_no", "'STREET' as premis_desc").coalesce(1).write.option("header", True).csv(str(tmp_path / "incidents.csv"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
        assert catalog.raw_incidents(spark, str(tmp_path)).rdd.getNumPartitions() == 1
        spark.conf.set(LINE_BREAKS, "false")
        split = catalog.raw_incidents(spark, str(tmp_path))
        assert split.rdd.getNumPartitions() > 4
        assert split.agg(F.sum("dr_no")).first()[0] == sum(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.unset(LINE_BREAKS)


def test_completed_points_join_the_zip_reports(spark, data_root, tmp_path):
    source, out = f"{data_root}/sf0.001", str(tmp_path)
    missing = jobs.complete_geocodes(spark, source, out).agg(F.sum("incident_count")).first()[0]
    before, after = (
        jobs.incidents_by_zip_year(spark, source, out, **more).where("zip is null").agg(F.sum("incident_count")).first()[0]
        for more in ({}, {"more": {"geocodes": f"{out}/complete_geocodes"}})
    )
    assert missing > 0 and after < before


def test_rejected_rows_stay_in_the_typed_table(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    rejects = jobs.incident_parse_rejects(spark, source, str(tmp_path))
    typed = read_table(spark, str(tmp_path / "incidents_typed"))
    dates = rejects.where("column_name = 'date_occ'").select("dr_no").distinct()
    assert typed.count() == catalog.raw_incidents(spark, source).count()
    assert typed.join(dates, "dr_no").where("date_occ is null").select("dr_no").distinct().count() == dates.count() > 0


def test_reports_read_csv_extracts(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("incidents", "geocodes", "income", "stations"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "incidents":  # as a spreadsheet exports them
            table = table.withColumn("vict_age", table.vict_age.cast("double")).withColumnRenamed("date_occ", "DATE OCC")
        keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        table.write.options(header=True, quoteAll=True, **keep).csv(str(tmp_path / f"{name}.csv"))
    for job in (jobs.busiest_months, jobs.street_day_parts, jobs.descent_income_both, jobs.nearest_distance_by_year, jobs.victim_age_by_descent):
        assert_same_rows(job(spark, str(tmp_path)).collect(), job(spark, source).collect())


def test_rows_without_a_point_spread_over_tasks(spark):
    points = spark.range(20_000).selectExpr("id", "cast(if(id < 100, 34.0, null) as double) lat", "-118.0D lon")
    geocodes = spark.createDataFrame([(34.0, -118.0, "90001")], "lat double, lon double, zip string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = with_zip(points, geocodes)
        sizes = [row[1] for row in joined.selectExpr("spark_partition_id() p").groupBy("p").count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 5_000
        assert joined.where("zip is not null").count() == 100
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_ordered_reports_are_written_in_order(spark, data_root):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        for value in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.enabled", value)
            counts = [r.incident_count for r in jobs.street_day_parts(spark, f"{data_root}/sf0.001").collect()]
            assert counts == sorted(counts, reverse=True) and len(counts) == 4
            months = [(r.year or 0, r["rank"]) for r in jobs.busiest_months_sql(spark, f"{data_root}/sf0.001").collect()]
            assert months == sorted(months)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_survey_year_comes_from_the_file_name(spark, data_root, tmp_path):
    folder = tmp_path / "income.csv"
    folder.mkdir()
    # Invented incomes, in files as a survey publishes them.
    (folder / "LA_income_2015.csv").write_text('Zip Code,Community,Estimated Median Income\n90001,Florence,"$33,887"\n')
    (folder / "LA_income_2017.csv").write_text('Zip Code,Community,Estimated Median Income\n90001,Florence,"$35,100"\n')
    rows = {tuple(r) for r in catalog.income(spark, str(tmp_path)).select("zip_code", "median_income", "income_year").collect()}
    assert rows == {(90001, 33887, 2015), (90001, 35100, 2017)}


def test_extracts_merge_into_one_named_table(spark, data_root, tmp_path):
    raw = catalog.raw_incidents(spark, f"{data_root}/sf0.001")
    later = raw.withColumns({"status": F.lit("ZZ"), "loaded_at": F.expr("loaded_at + interval 1000 days")})
    raw.write.parquet(str(tmp_path / "first/incidents.parquet"))
    later.where("dr_no % 2 = 0").write.parquet(str(tmp_path / "second/incidents.parquet"))
    for source in ("first", "second"):
        current = jobs.latest_report_per_number(spark, str(tmp_path / source), str(tmp_path / "out"), table="city")
    assert current.count() == raw.select("dr_no").distinct().count()
    assert current.where("status = 'ZZ'").count() == raw.where("dr_no % 2 = 0").select("dr_no").distinct().count()
