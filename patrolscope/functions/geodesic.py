"""Ellipsoidal distances on WGS-84, vectorised with NumPy and exposed as Arrow UDFs.

Distances are geodesics on the WGS-84 ellipsoid computed with Vincenty's inverse
formula (Survey Review, 1975), iterated to convergence. Results are whole metres,
rounded half up, because every report in this package compares and averages
distances at metre resolution; integer metres keep sums exact and independent of
partition order.

The NumPy kernels work on whole Arrow batches, so a Spark task evaluates thousands of
pairs per Python call. The module pickles by value, so Python workers do not need the
package on their path.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A_M = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B_M = WGS84_A_M * (1 - WGS84_F)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-12

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vincenty_metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Geodesic length in metres for arrays of point pairs given in degrees.

    NaN marks pairs with a missing coordinate or a latitude beyond 90 degrees.
    """
    points = [np.asarray(x, dtype=np.float64) for x in (lat1, lon1, lat2, lon2)]
    metres = _vincenty(*points)
    valid = np.isfinite(points).all(axis=0) & (np.abs(points[0]) <= 90) & (np.abs(points[2]) <= 90)
    opposite = np.flatnonzero(np.isnan(metres) & valid)
    if opposite.size:
        metres[opposite] = _halfway_round(*(x[opposite] for x in points))
    return metres


def _halfway_round(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Geodesic length between points almost opposite each other on the globe.

    Every way there crosses the circle a quarter of the globe from the first point, so
    the shortest one is the least sum of the two parts over the points of that circle.
    """
    start, longitude = np.radians(lat1)[:, None], np.radians(lon1)[:, None]
    best, reach = np.zeros((len(lat1), 1)), np.pi
    steps = np.linspace(-1, 1, 65)
    for _ in range(6):
        azimuth = best + reach * steps
        middle = np.arcsin(np.clip(np.cos(start) * np.cos(azimuth), -1, 1))
        turn = np.arctan2(np.sin(azimuth) * np.cos(start), -np.sin(start) * np.sin(middle))
        via = np.degrees(middle).ravel(), np.degrees(longitude + turn).ravel()
        there = _vincenty(np.repeat(lat1, steps.size), np.repeat(lon1, steps.size), *via)
        back = _vincenty(*via, np.repeat(lat2, steps.size), np.repeat(lon2, steps.size))
        total = (there + back).reshape(azimuth.shape)
        at = np.nanargmin(total, axis=1)[:, None]
        best, reach = np.take_along_axis(azimuth, at, axis=1), reach / 16
    return np.take_along_axis(total, at, axis=1)[:, 0]


def _vincenty(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Vincenty's inverse formula; NaN also where it doesn't converge."""
    lat1 = np.asarray(lat1, dtype=np.float64)
    lon1 = np.asarray(lon1, dtype=np.float64)
    lat2 = np.asarray(lat2, dtype=np.float64)
    lon2 = np.asarray(lon2, dtype=np.float64)
    a, b, f = WGS84_A_M, WGS84_B_M, WGS84_F

    bad = ~(np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2))
    bad |= (np.abs(lat1) > 90) | (np.abs(lat2) > 90)
    lat1 = np.where(bad, 0.0, lat1)
    lat2 = np.where(bad, 0.0, lat2)
    lon1 = np.where(bad, 0.0, lon1)
    lon2 = np.where(bad, 0.0, lon2)

    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    n = lam.shape[0]
    sin_sigma = np.zeros(n)
    cos_sigma = np.ones(n)
    sigma = np.zeros(n)
    cos_sq_alpha = np.ones(n)
    cos_2sigma_m = np.zeros(n)
    converged = bad.copy()

    for _ in range(_MAX_ITERATIONS):
        idx = np.flatnonzero(~converged)
        if idx.size == 0:
            break
        sl, cl = np.sin(lam[idx]), np.cos(lam[idx])
        su1, cu1, su2, cu2 = sin_u1[idx], cos_u1[idx], sin_u2[idx], cos_u2[idx]
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sg = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            csa = 1 - sin_alpha**2
            c2sm = np.where(csa == 0, 0.0, cs - 2 * su1 * su2 / csa)
        c = f / 16 * csa * (4 + f * (4 - 3 * csa))
        lam_new = big_l[idx] + (1 - c) * f * sin_alpha * (
            sg + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm**2))
        )
        done = (np.abs(lam_new - lam[idx]) < _TOLERANCE) | (ss == 0)
        lam[idx] = lam_new
        sin_sigma[idx], cos_sigma[idx], sigma[idx] = ss, cs, sg
        cos_sq_alpha[idx], cos_2sigma_m[idx] = csa, c2sm
        converged[idx[done]] = True
    converged &= (sin_sigma != 0) | (cos_sigma > 0)  # exactly opposite points have no single azimuth

    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (
        cos_2sigma_m
        + big_b
        / 4
        * (
            cos_sigma * (-1 + 2 * cos_2sigma_m**2)
            - big_b / 6 * cos_2sigma_m * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sigma_m**2)
        )
    )
    s = b * big_a * (sigma - delta_sigma)
    s = np.where(sin_sigma == 0, 0.0, s)
    return np.where(bad | ~converged, np.nan, s)


def whole_metres(metres: np.ndarray) -> pd.Series:
    """Round metres half up to integers; NaN becomes a missing value."""
    out = np.floor(np.asarray(metres, dtype=np.float64) + 0.5)
    mask = ~np.isfinite(out)
    return pd.Series(pd.arrays.IntegerArray(np.where(mask, 0, out).astype(np.int64), mask))


@F.pandas_udf(T.LongType())
def _geodesic_metres_udf(
    lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series
) -> pd.Series:
    return whole_metres(
        vincenty_metres(
            lat1.to_numpy(dtype=np.float64, na_value=np.nan),
            lon1.to_numpy(dtype=np.float64, na_value=np.nan),
            lat2.to_numpy(dtype=np.float64, na_value=np.nan),
            lon2.to_numpy(dtype=np.float64, na_value=np.nan),
        )
    )


def geodesic_metres(lat1, lon1, lat2, lon2) -> Column:
    """Column of whole metres between two points in degrees; NULL if any input is NULL.

    The UDF is marked non-deterministic only so that the optimizer never copies it
    into a pushed-down filter, which would compute every distance twice.
    """
    return _geodesic_metres_udf.asNondeterministic()(
        F.col(lat1) if isinstance(lat1, str) else lat1,
        F.col(lon1) if isinstance(lon1, str) else lon1,
        F.col(lat2) if isinstance(lat2, str) else lat2,
        F.col(lon2) if isinstance(lon2, str) else lon2,
    )


def metres_to_km(metres: Column) -> Column:
    """Whole metres as kilometres (three decimals, exact in a double)."""
    return metres.cast("double") / F.lit(1000.0)


NEAREST_SCHEMA = T.StructType(
    [T.StructField("site_id", T.IntegerType()), T.StructField("metres", T.LongType())]
)

# Point-site pairs screened per NumPy step of the nearest-site search.
_SCREEN_CELLS = 2_000_000


def _unit_vectors(lat, lon) -> np.ndarray:
    """Points on the auxiliary unit sphere of reduced latitude, one row per point."""
    beta = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat)))
    lam = np.radians(lon)
    return np.stack([np.cos(beta) * np.cos(lam), np.cos(beta) * np.sin(lam), np.sin(beta)], axis=-1)


def nearest_sites(lat, lon, site_id, site_lat, site_lon, other_than=None) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the site at the smallest whole-metre distance, ties to the lower id.

    ``other_than`` has a site id for each point that must not be its answer. Returns
    (ids, metres) with -1 where no site is measurable. Candidates are
    screened with the angle between points on the auxiliary sphere of reduced
    latitude: the ellipsoid is that sphere stretched by at most ``a`` and at least
    ``b``, so ``b * angle <= geodesic <= a * angle``, and a site can only be nearest
    (after rounding to whole metres) if its angle is below
    ``(a * smallest angle + 1 m) / b``. Exact distances are computed only for those
    candidates.
    """
    lat = np.asarray(lat, dtype=np.float64)
    lon = np.asarray(lon, dtype=np.float64)
    n = lat.shape[0]
    best_id = np.full(n, -1, dtype=np.int64)
    best_m = np.full(n, -1, dtype=np.int64)
    if n == 0 or len(site_id) == 0:
        return best_id, best_m
    sid = np.asarray(site_id, dtype=np.int64)
    slat = np.asarray(site_lat, dtype=np.float64)
    slon = np.asarray(site_lon, dtype=np.float64)
    svec = _unit_vectors(slat, slon)
    ok = np.isfinite(lat) & np.isfinite(lon) & (np.abs(lat) <= 90)
    step = max(1, _SCREEN_CELLS // len(sid))
    for lo in range(0, n, step):
        rows = np.flatnonzero(ok[lo : lo + step]) + lo
        if rows.size == 0:
            continue
        pvec = _unit_vectors(lat[rows], lon[rows])
        chord = np.linalg.norm(pvec[:, None, :] - svec[None, :, :], axis=-1)
        angle = 2 * np.arcsin(np.minimum(1.0, chord / 2))
        if other_than is not None and np.isfinite(other_than[rows]).any():
            angle[other_than[rows][:, None] == sid] = np.inf
        bound = (WGS84_A_M * angle.min(axis=1) + 2.0) / WGS84_B_M * (1 + 1e-9)
        r, c = np.nonzero((angle <= bound[:, None]) & np.isfinite(angle))
        metres = np.floor(vincenty_metres(lat[rows][r], lon[rows][r], slat[c], slon[c]) + 0.5)
        good = np.isfinite(metres)
        r, c, metres = r[good], c[good], metres[good]
        if r.size == 0:
            continue
        order = np.lexsort((sid[c], metres, r))
        r, c, metres = r[order], c[order], metres[order]
        first = np.ones(r.size, dtype=bool)
        first[1:] = r[1:] != r[:-1]
        best_id[rows[r[first]]] = sid[c[first]]
        best_m[rows[r[first]]] = metres[first].astype(np.int64)
    return best_id, best_m


def nearest_site_column(lat: Column, lon: Column, site_id, site_lat, site_lon, other_than: Column | None = None) -> Column:
    """struct(site_id, metres) of the nearest of the given sites; NULL fields if none.

    A site whose id is in ``other_than`` isn't the answer for that row.

    The site arrays travel to executors once, inside the function's closure; the
    caller bounds their size.
    """
    sid = np.asarray(site_id, dtype=np.int64)
    slat = np.asarray(site_lat, dtype=np.float64)
    slon = np.asarray(site_lon, dtype=np.float64)

    other = F.lit(None).cast("int") if other_than is None else other_than

    @F.pandas_udf(NEAREST_SCHEMA)
    def nearest(plat: pd.Series, plon: pd.Series, excluded: pd.Series) -> pd.DataFrame:
        ids, metres = nearest_sites(
            plat.to_numpy(dtype=np.float64, na_value=np.nan),
            plon.to_numpy(dtype=np.float64, na_value=np.nan),
            sid,
            slat,
            slon,
            excluded.to_numpy(dtype=np.float64, na_value=np.nan),
        )
        missing = ids < 0
        return pd.DataFrame(
            {
                "site_id": pd.arrays.IntegerArray(np.where(missing, 0, ids).astype(np.int32), missing),
                "metres": pd.arrays.IntegerArray(np.where(missing, 0, metres), missing),
            }
        )

    return nearest.asNondeterministic()(lat, lon, other)


ASSIGNED_AND_NEAREST_SCHEMA = T.StructType(
    [
        T.StructField("assigned_metres", T.LongType()),
        T.StructField("site_id", T.IntegerType()),
        T.StructField("metres", T.LongType()),
    ]
)


def assigned_and_nearest_column(
    lat: Column, lon: Column, assigned_lat: Column, assigned_lon: Column, site_id, site_lat, site_lon
) -> Column:
    """struct(assigned_metres, site_id, metres): the distance to a given site and the nearest of ``site_*``.

    One Arrow round trip serves both measurements of a row.
    """
    sid = np.asarray(site_id, dtype=np.int64)
    slat = np.asarray(site_lat, dtype=np.float64)
    slon = np.asarray(site_lon, dtype=np.float64)

    @F.pandas_udf(ASSIGNED_AND_NEAREST_SCHEMA)
    def measure(plat: pd.Series, plon: pd.Series, alat: pd.Series, alon: pd.Series) -> pd.DataFrame:
        p_lat = plat.to_numpy(dtype=np.float64, na_value=np.nan)
        p_lon = plon.to_numpy(dtype=np.float64, na_value=np.nan)
        assigned = np.floor(
            vincenty_metres(p_lat, p_lon, alat.to_numpy(dtype=np.float64, na_value=np.nan),
                            alon.to_numpy(dtype=np.float64, na_value=np.nan)) + 0.5
        )
        a_missing = ~np.isfinite(assigned)
        ids, metres = nearest_sites(p_lat, p_lon, sid, slat, slon)
        missing = ids < 0
        return pd.DataFrame(
            {
                "assigned_metres": pd.arrays.IntegerArray(np.where(a_missing, 0, assigned).astype(np.int64), a_missing),
                "site_id": pd.arrays.IntegerArray(np.where(missing, 0, ids).astype(np.int32), missing),
                "metres": pd.arrays.IntegerArray(np.where(missing, 0, metres), missing),
            }
        )

    return measure.asNondeterministic()(lat, lon, assigned_lat, assigned_lon)
