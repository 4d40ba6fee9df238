"""Structured Streaming jobs over incident extracts landing in a folder.

Each job reads the landing folder as a stream with the declared raw schema and keeps
its progress, and any aggregation state, in a checkpoint folder, so a stopped job
restarts where it left off. Append jobs use the file sink, which commits each
micro-batch exactly once. Jobs that keep a table current add a new version of it
from ``foreachBatch`` (see ``sources.sinks``), so a replayed micro-batch only repeats a
version, and a stream that starts anew on another checkpoint adds to the same table.

Every function returns the started ``StreamingQuery``; callers choose the trigger
(``available_now=True`` processes what has landed and stops) and may bound each
micro-batch with ``max_files_per_trigger``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patrolscope.operators.ranking import in_order, top_n_per_group
from patrolscope.plans import calendar, day_parts, distances, quality
from patrolscope.sources.schemas import RAW_INCIDENTS
from patrolscope.sources.sinks import batch_version, write_version
from patrolscope.sources.typed import type_incidents
from patrolscope.streaming import upsert
from patrolscope.streaming.repeat_alerts import repeat_alerts

SECONDS_PER_DAY = 86_400


def incident_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, schema: StructType = RAW_INCIDENTS
) -> DataFrame:
    """Raw incident files landing in ``landing_dir``, as an unbounded table with the columns of ``schema``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _append(df: DataFrame, table_dir: str, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(name)
    )
    return _trigger(writer, available_now).start()


def _batch_name(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """A name that this micro-batch has in every replay and no other stream's has: its checkpoint's id and its number."""
    stream = json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"].replace("-", "")
    return f"{stream}.{batch_id}"


def _version_each_batch(table_dir: str, checkpoint_dir: str, shape=None):
    """A ``foreachBatch`` writer that adds the batch's full result as the newest version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch.sparkSession, checkpoint_dir, batch_id)
        version = batch_version(batch.sparkSession, table_dir, name)
        write_version(shape(batch) if shape else batch, table_dir, version, name)

    return write


def _complete(df: DataFrame, table_dir: str, checkpoint_dir: str, name: str, available_now: bool, shape=None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_version_each_batch(table_dir, checkpoint_dir, shape))
        .queryName(name)
    )
    return _trigger(writer, available_now).start()


def load_incidents_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None, schema: StructType = RAW_INCIDENTS,
) -> StreamingQuery:
    """Appends each arriving incident row, typed as in the batch load, to ``table_dir``.

    A stream has to know its columns beforehand: where the files have more than the
    declared ones, ``schema`` names them all, and they pass through.
    """
    typed = type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger, schema))
    return _append(typed, table_dir, checkpoint_dir, "load_incidents", available_now)


def incident_rejects_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends the date and time values of arriving rows that fail to parse to a quarantine table."""
    rejects = quality.incident_parse_rejects(incident_stream(spark, landing_dir, max_files_per_trigger))
    return _append(rejects, table_dir, checkpoint_dir, "incident_rejects", available_now)


def assigned_distances_stream(
    spark: SparkSession, landing_dir: str, stations: DataFrame, table_dir: str, checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends each arriving located incident with its own-area station and distance.

    ``stations`` is a static, size-checked table joined by broadcast to every batch.
    """
    typed = type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger))
    measured = distances.incident_assigned_distance(typed, stations)
    return _append(measured, table_dir, checkpoint_dir, "assigned_distances", available_now)


def monthly_counts_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps incident counts per (year, month) of occurrence current, late reports included.

    The state holds one count per month, so it stays small however long the
    stream runs.
    """
    counts = calendar.monthly_counts(type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger)))
    return _complete(counts, table_dir, checkpoint_dir, "monthly_counts", available_now)


def _rank_months(counts: DataFrame) -> DataFrame:
    ranked = top_n_per_group(counts, "year", [F.col("incident_count").desc(), F.col("month").asc()], 3)
    return in_order(ranked.select("year", "month", "incident_count", F.col("rank").cast("int")), "year", "rank")


def busiest_months_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the three busiest months of each year current; the ranking is rewritten each batch."""
    counts = calendar.monthly_counts(type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger)))
    return _complete(counts, table_dir, checkpoint_dir, "busiest_months", available_now, shape=_rank_months)


def street_day_parts_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps street incident counts per part of the day current."""
    typed = type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger))
    kept = typed.where(F.col("premis_desc") == "STREET")
    counts = day_parts.day_part_counts(kept)
    by_count = [F.col("incident_count").desc(), F.col("day_part").asc()]
    return _complete(counts, table_dir, checkpoint_dir, "street_day_parts", available_now, shape=lambda rows: in_order(rows, *by_count))


def latest_report_upsert_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merges arriving rows into a current table keyed by dr_no; the newest loaded_at wins."""
    raw = incident_stream(spark, landing_dir, max_files_per_trigger)
    writer = (
        raw.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(
            lambda batch, batch_id: upsert.merge_latest(batch, table_dir, _batch_name(spark, checkpoint_dir, batch_id))
        )
        .queryName("latest_report_upsert")
    )
    return _trigger(writer, available_now).start()


def corrected_counts_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the number of reports per (area, case status) current; a correction moves its report.

    The state holds for each report number the area and status that were loaded last, so
    late, repeated and outdated rows change nothing. Each batch counts the state anew, and
    a status that no report has any longer disappears.
    """
    rows = incident_stream(spark, landing_dir, max_files_per_trigger)
    latest = rows.groupBy("dr_no").agg(F.max(F.struct("loaded_at", "status", "area")).alias("now"))
    return _complete(latest, table_dir, checkpoint_dir, "corrected_counts", available_now, shape=quality.count_current_status)


def _occurred(typed: DataFrame) -> DataFrame:
    """Adds ``occurred_at``, the start of the day of occurrence, as event time.

    Days are counted from the epoch, so the session's time zone doesn't shift them. A date
    after the row's arrival is a typing error; it is left out, as it would close the days before it.
    """
    day_number = F.unix_date("date_occ")
    arrived = F.floor(F.unix_seconds("loaded_at") / SECONDS_PER_DAY) + 1
    possible = typed.where(F.col("loaded_at").isNull() | (day_number <= arrived))
    return possible.withColumn("occurred_at", F.timestamp_seconds(day_number * SECONDS_PER_DAY))


def daily_counts_watermarked_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, lateness: str = "30 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Counts incidents per occurrence day, closing a day once the stream has seen
    occurrences ``lateness`` past it; reports for a closed day are dropped.

    Each closed day is appended once, with its final count.
    """
    occurred = _occurred(type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger)))
    daily = (
        occurred.withWatermark("occurred_at", lateness)
        .groupBy(F.window("occurred_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("incident_count"))
        .select(F.date_from_unix_date((F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")).alias("day"), "incident_count")
    )
    return _append(daily, table_dir, checkpoint_dir, "daily_counts", available_now)


def repeat_alerts_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, lateness: str = "30 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends an alert as soon as a point has three reports within 14 days; a restart repeats none."""
    occurred = _occurred(type_incidents(incident_stream(spark, landing_dir, max_files_per_trigger)))
    return _append(repeat_alerts(occurred, lateness), table_dir, checkpoint_dir, "repeat_alerts", available_now)
