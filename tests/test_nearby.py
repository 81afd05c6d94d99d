"""The nearest destinations, compared with all pairs."""

import math
import random

from stayflow.plans.nearby import nearby_destinations

COLUMNS = "srch_destination_id int, name string, latitude double, longitude double"


def brute(rows):
    known = [r for r in rows if r[0] is not None and r[2] is not None and r[3] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180]
    point = {r[0]: (math.cos(a := math.radians(r[2])) * math.cos(b := math.radians(r[3])), math.cos(a) * math.sin(b), math.sin(a)) for r in known}
    found = {}
    for a, p in point.items():
        away = sorted((round(2 * 6371 * math.asin(min(1, math.dist(p, q) / 2)), 6), b) for b, q in point.items() if b != a)
        found[a] = away[:5]
    return found


def check(spark, rows):
    want, got = brute(rows), {}
    for r in nearby_destinations(spark.createDataFrame(rows, COLUMNS)).orderBy("srch_destination_id", "rank").collect():
        near = got.setdefault(r.srch_destination_id, [])
        near.append((round(r.distance_km, 6), r.nearby_id))
        assert r["rank"] == len(near) and r.name == f"d{r.srch_destination_id}" and r.nearby_name == f"d{r.nearby_id}"
    assert got == {a: near for a, near in want.items() if near}


def test_nearest_equal_all_pairs(spark):
    draw = random.Random(3)
    places = [(draw.gauss(48, 0.1), draw.gauss(2, 0.1)) for _ in range(150)]  # a city
    places += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(150)]
    places += [(10.0, 20.0)] * 12 + [(90.0, 5.0), (90.0, -70.0), (-90.0, 0.0), (5.0, 180.0), (5.0, -180.0), (5.0, 179.99), (5.0, -179.98)]
    draw.shuffle(places)
    rows = [(i, f"d{i}", *place) for i, place in enumerate(places)]
    check(spark, rows + [(900, "d900", 91.0, 0.0), (901, "d901", None, 0.0), (None, "x", 1.0, 1.0), (902, "d902", 0.0, float("nan"))])


def test_few_destinations(spark):
    check(spark, [(i, f"d{i}", 10.0 * i, 170.0) for i in range(3)])
    check(spark, [(1, "d1", 1.0, 1.0)])
