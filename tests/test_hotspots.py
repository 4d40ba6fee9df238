"""k-means hotspots against a plain NumPy Lloyd's iteration."""

from __future__ import annotations

import os

import numpy as np
from patrolscope.plans.distances import firearm_hotspot_centres
from patrolscope.sources import catalog


def _brute_force(points: np.ndarray, weights: np.ndarray, centres: list[tuple[int, float, float]], rounds: int = 100):
    ids = np.array([c[0] for c in centres])
    cen = np.array([[c[1], c[2]] for c in centres])
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and np.array_equal(assign, prev):
            break
        new = cen.copy()
        for j in range(len(ids)):
            m = assign == j
            if m.any():
                new[j] = (points[m] * weights[m, None]).sum(axis=0) / weights[m].sum()
        prev, cen = assign, new
    d = ((points[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    counts = {int(ids[j]): int(weights[assign == j].sum()) for j in range(len(ids))}
    return {int(ids[j]): (counts[int(ids[j])], cen[j, 0], cen[j, 1]) for j in range(len(ids))}


def test_hotspots_match_numpy(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    inc, st = catalog.incidents(spark, data_dir), catalog.stations(spark, data_dir)
    got = {r.station_id: (r.point_count, r.centre_lat, r.centre_lon) for r in firearm_hotspot_centres(inc, st).collect()}

    fire = inc.where("weapon_used_cd >= 100 AND weapon_used_cd < 200 AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0")
    pts = fire.groupBy("lat", "lon").count().orderBy("lat", "lon").toPandas()
    seeds = sorted((r.station_id, r.station_lat, r.station_lon) for r in st.where("station_lat IS NOT NULL").collect())
    want = _brute_force(pts[["lat", "lon"]].to_numpy(), pts["count"].to_numpy(), seeds)

    assert set(got) == set(want)
    for k, (n, la, lo) in want.items():
        assert got[k][0] == n
        assert abs(got[k][1] - la) < 1e-9 and abs(got[k][2] - lo) < 1e-9
