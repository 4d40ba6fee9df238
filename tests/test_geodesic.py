"""The geodesic kernel, its UDFs and the nearest-site screening.

Random points and sites are made up for the tests; the reference distances are
WGS-84 geodesics.
"""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patrolscope.functions.geodesic import geodesic_metres, nearest_sites, vincenty_metres

# Reference distances on WGS-84, in km.
VECTORS = [
    ((0, 0), (0, 1), 111.319491),
    ((0, 0), (1, 0), 110.574389),
    ((0, 0), (90, 0), 10001.965729),
    ((34.05, -118.25), (34.15, -118.25), 11.092419),
    ((34.05, -118.25), (34.05, -118.35), 9.233062),
    ((33.75, -118.29), (34.27, -118.47), 60.028451),
]


@pytest.mark.parametrize("a, b, km", VECTORS)
def test_vincenty_vectors(a, b, km):
    got = vincenty_metres([a[0]], [a[1]], [b[0]], [b[1]])[0] / 1000
    assert abs(got - km) < 1e-6


def test_equal_points_and_missing_inputs():
    got = vincenty_metres([34.0, np.nan, 91.0], [-118.0, 0.0, 0.0], [34.0, 1.0, 0.0], [-118.0, 1.0, 0.0])
    assert got[0] == 0.0
    assert np.isnan(got[1]) and np.isnan(got[2])


coords = st.tuples(st.floats(33.5, 34.5), st.floats(-118.8, -118.0))


@settings(max_examples=200, deadline=None)
@given(coords, coords)
def test_distance_is_symmetric(p, q):
    ab = vincenty_metres([p[0]], [p[1]], [q[0]], [q[1]])[0]
    ba = vincenty_metres([q[0]], [q[1]], [p[0]], [p[1]])[0]
    assert abs(ab - ba) < 1e-6


@settings(max_examples=30, deadline=None)
@given(st.lists(coords, min_size=1, max_size=40), st.lists(coords, min_size=1, max_size=12))
def test_nearest_sites_matches_brute_force(points, sites):
    lat = np.array([p[0] for p in points])
    lon = np.array([p[1] for p in points])
    sid = np.arange(len(sites)) * 3 + 1
    slat = np.array([s[0] for s in sites])
    slon = np.array([s[1] for s in sites])
    ids, metres = nearest_sites(lat, lon, sid, slat, slon)
    for i in range(len(points)):
        m = np.floor(vincenty_metres(np.full(len(sites), lat[i]), np.full(len(sites), lon[i]), slat, slon) + 0.5)
        order = np.lexsort((sid, m))
        assert ids[i] == sid[order[0]]
        assert metres[i] == m[order[0]]


def test_nearest_sites_ties_go_to_lower_id():
    ids, metres = nearest_sites([34.0], [-118.3], [7, 2], [34.1, 34.1], [-118.3, -118.3])
    assert ids[0] == 2 and metres[0] > 0


def test_nearest_sites_without_sites():
    ids, metres = nearest_sites([34.0], [-118.3], [], [], [])
    assert ids[0] == -1 and metres[0] == -1


def test_geodesic_udf(spark):
    df = spark.createDataFrame(
        [(34.05, -118.25, 34.15, -118.25), (34.0, -118.0, 34.0, -118.0), (None, -118.0, 34.0, -118.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(geodesic_metres("a", "b", "c", "d")).collect()]
    assert got == [11092, 0, None]


def test_points_opposite_each_other_have_a_distance():
    # Half the meridian round both poles is the shortest way between opposite points on the equator.
    half_meridian = 20_003_931.4586
    got = vincenty_metres([0.0, 30.0, 90.0, 0.0], [0.0, 10.0, 0.0, 0.0], [0.0, -30.0, -90.0, 0.5], [180.0, -170.0, 0.0, 179.5])
    np.testing.assert_allclose(got[:3], half_meridian, atol=0.01)
    np.testing.assert_allclose(got[3], 19_936_288.579, atol=0.01)
