"""Join operators: exact-point reverse geocoding, station lookups and nearest-site search.

Lookups that are small by nature (stations, income cohorts) are broadcast, but only
after their row count is checked against a bound; a table over the bound is joined
by shuffle instead, never broadcast into executor memory. Lookups that grow
with the data (geocodes) are joined by shuffle, or by broadcast when Catalyst and
adaptive execution measure them small; keys that hold a large share of the rows
are salted so that no task receives most of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolscope.functions.geodesic import assigned_and_nearest_column, geodesic_metres, nearest_site_column
from patrolscope.operators.nearest_grid import FIRST_CELL_DEG, nearest_site_by_grid

# Largest lookup this package broadcasts to every task.
MAX_BROADCAST_ROWS = 100_000
# Largest site table the nearest-site search ships to every task.
MAX_NEAREST_SITES = 10_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, what: str = "lookup") -> DataFrame:
    """``broadcast(df)`` once it is proven to hold at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for small tables
    and stops early for large ones. A table over the bound is returned without the
    hint, and the join that uses it becomes a shuffle join planned by Catalyst.
    ``what`` names the table in error messages of callers that require a broadcast.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def float_key(c) -> Column:
    """Coordinate as a 32-bit float, the precision at which points are matched."""
    return (F.col(c) if isinstance(c, str) else c).cast("float")


# A key holding at least this share of the left rows is split over salt buckets,
# each holding about this share of the rows.
HOT_KEY_SHARE = 1e-4
# Rows without a key are spread over this many salts.
NULL_KEY_BUCKETS = 1 << 20


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE) -> DataFrame:
    """Key values held by at least ``share`` of the rows, with a salt bucket count each.

    ``_buckets`` is the key's row count divided by ``share`` of all rows, rounded up,
    so each bucket of a hot key holds about ``share`` of the rows. There are at most
    ``1 / share`` hot keys and at most ``2 / share`` buckets in all. One aggregation
    over the key columns, partially aggregated on the map side; the total comes from
    the per-key counts, so the rows are read once.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    per_bucket = F.col("_total") * F.lit(share)
    # One expression over the keys, their count and the total: the optimizer keeps it
    # above the join, so both sides share one aggregation and the rows are read once.
    keep = F.when(~present, F.lit(False)).otherwise(F.col("_n") >= per_bucket)
    hot = counts.crossJoin(F.broadcast(total)).where(keep)
    return hot.select(*keys, F.ceil(F.col("_n") / per_bucket).cast("int").alias("_buckets"))


def salted_left_join(left: DataFrame, right: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE) -> DataFrame:
    """Left equi-join on ``keys`` (same names on both sides) that splits hot keys.

    Left rows of a hot key spread over that key's salt buckets by a hash of the
    whole row and its position, so even identical rows spread; the right rows of a
    hot key are copied into each of its buckets.
    Rows with a NULL key match nothing, so they spread over all tasks.
    Other keys use salt 0 on both sides. One shuffle join on (keys, salt) then gives
    every left row all of its matches, and no task receives much more than ``share``
    of the left rows for any one key, however hot. The hot-key list is bounded by
    ``1 / share`` rows and broadcast; the right side grows by at most ``2 / share``
    copies of hot-key rows.
    """
    hot = F.broadcast(hot_keys(left, keys, share))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns], F.monotonically_increasing_id())
    unmatched = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    salt = (
        F.when(unmatched, F.pmod(row_hash, F.lit(NULL_KEY_BUCKETS)))
        .when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
        .otherwise(F.lit(0))
    )
    l = left.join(hot, keys, "left").withColumn("_salt", salt.cast("int")).drop("_buckets")
    salts = F.when(F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - 1)).otherwise(F.array(F.lit(0)))
    r = right.join(hot, keys, "left").withColumn("_salt", F.explode(salts)).drop("_buckets")
    return l.join(r, [*keys, "_salt"], "left").drop("_salt")


def with_zip(points: DataFrame, geocodes: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Left join of points to every geocode row at the same point, compared as 32-bit floats.

    ``geocodes`` is typed (lat, lon, zip). A point with k geocode rows gives k rows;
    a point with none, or with a NULL coordinate, keeps one row with a NULL zip.
    Busy points are salted (see ``salted_left_join``), so one point holding a large
    share of the rows does not land in one task.
    """
    g = geocodes.select(float_key("lat").alias("_klat"), float_key("lon").alias("_klon"), "zip")
    p = points.withColumn("_klat", float_key(lat)).withColumn("_klon", float_key(lon))
    return salted_left_join(p, g, ["_klat", "_klon"]).drop("_klat", "_klon")


def with_assigned_station(
    df: DataFrame, stations: DataFrame, area: str = "area", keep: tuple[str, ...] = ("division", "station_lat", "station_lon")
) -> DataFrame:
    """Left join of rows to the station serving their area; unmatched rows keep NULLs."""
    st = stations.select("station_id", *keep)
    joined = df.join(checked_broadcast(st, what="stations"), F.col(area) == F.col("station_id"), "left")
    return joined


def all_pairs(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Every point with every site; the site table is broadcast when it is proven small."""
    return points.crossJoin(checked_broadcast(sites, what="sites"))


def _shippable_sites(sites: DataFrame, site_id: str, site_lat: str, site_lon: str) -> list[tuple] | None:
    """Sites with both coordinates as (id, lat, lon) sorted by id, or None if too many to ship."""
    located = sites.where(F.col(site_lat).isNotNull() & F.col(site_lon).isNotNull()).select(
        F.col(site_id).cast("int").alias("id"), F.col(site_lat).cast("double").alias("lat"),
        F.col(site_lon).cast("double").alias("lon"),
    )
    bounded = located.limit(MAX_NEAREST_SITES + 1).collect()
    if len(bounded) > MAX_NEAREST_SITES:
        return None
    return sorted((r["id"], r["lat"], r["lon"]) for r in bounded)


def with_assigned_and_nearest(
    points: DataFrame,
    sites: DataFrame,
    area: str = "area",
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Adds the station of each row's area (station_id, division, metres) and the nearest
    station (nearest_id, nearest_metres), measuring both in one pass over the rows."""
    assigned = with_assigned_station(points, sites, area)
    rows = _shippable_sites(sites, "station_id", "station_lat", "station_lon")
    if rows is None:
        measured = assigned.withColumn("metres", geodesic_metres(lat, lon, "station_lat", "station_lon"))
        return nearest_site(measured.drop("station_lat", "station_lon"), sites, lat=lat, lon=lon)
    both = assigned_and_nearest_column(
        F.col(lat), F.col(lon), F.col("station_lat"), F.col("station_lon"),
        [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows],
    )
    cols = [c for c in assigned.columns if c not in ("station_lat", "station_lon")]
    return assigned.withColumn("_both", both).select(
        *[F.col(f"`{c}`") for c in cols],
        F.col("_both.assigned_metres").alias("metres"),
        F.col("_both.site_id").alias("nearest_id"),
        F.col("_both.metres").alias("nearest_metres"),
    )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id: str = "station_id",
    site_lat: str = "station_lat",
    site_lon: str = "station_lon",
    lat: str = "lat",
    lon: str = "lon",
    out_id: str = "nearest_id",
    out_metres: str = "nearest_metres",
    other_than: str | None = None,
    first_cell_deg: float = FIRST_CELL_DEG,
) -> DataFrame:
    """Adds the site at the smallest whole-metre geodesic distance, ties to the lower id.

    ``other_than`` names a column with a site id that must not be the row's answer, such
    as the nearest one when the second nearest is wanted.

    Points are never shuffled and no row is built per pair: the sites (those with
    both coordinates, at most ``MAX_NEAREST_SITES``) are shipped to every task once,
    and each Arrow batch of points is screened against all of them in NumPy before
    exact distances are computed for the few candidates. A larger site table is
    searched by ``nearest_grid.nearest_site_by_grid`` instead, with shuffle joins on
    grid cells, at first ``first_cell_deg`` wide. Points without any site get NULLs.
    """
    rows = _shippable_sites(sites, site_id, site_lat, site_lon)
    if rows is None:
        return nearest_site_by_grid(
            points, sites, site_id, site_lat, site_lon, lat, lon, out_id, out_metres, other_than, first_cell_deg
        )
    best = nearest_site_column(
        F.col(lat), F.col(lon), [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows],
        F.col(other_than) if other_than else None,
    )
    return points.withColumn("_best", best).select(
        *[F.col(f"`{c}`") for c in points.columns],
        F.col("_best.site_id").alias(out_id),
        F.col("_best.metres").alias(out_metres),
    )
