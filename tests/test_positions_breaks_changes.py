"""ZIP positions and breaks in sales against brute force, changes between stored versions, and late lines from two streams."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse import schemas
from starhouse.plans import breaks, positions
from starhouse.session import scratch_path
from starhouse.sources.changes import changed_buckets, changes_between, store_version
from starhouse.sources.feeds import read_feed
from starhouse.streaming.late_dispatches import late_lines, read_late_dispatches, stream_late_dispatches


def mean_distance(at, samples) -> float:
    return float(np.hypot(*(samples - np.asarray(at)).T).mean())


def least_mean_distance(samples) -> float:
    """By trying every sample, then ever smaller steps in 16 directions from the best."""
    best = min(samples, key=lambda s: mean_distance(s, samples))
    least, step = mean_distance(best, samples), 1.0
    turns = np.arange(16) * np.pi / 8
    while step > 1e-10:
        tried = [best + step * np.array([np.cos(a), np.sin(a)]) for a in turns]
        found = min(tried, key=lambda t: mean_distance(t, samples))
        if mean_distance(found, samples) < least:
            best, least = found, mean_distance(found, samples)
        else:
            step /= 2
    return least


def test_geometric_medians_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    groups = {"one": [[1.0, 2.0]], "two": [[0.0, 0.0], [1.0, 0.0]], "same": [[3.0, 3.0]] * 5, "line": [[float(i), 2.0 * i] for i in range(9)],
              "heavy": [[0.0, 0.0]] * 6 + [[1.0, 0.0], [0.0, 1.0], [5.0, 5.0]], "square": [[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]]}
    for i in range(120):
        near = rng.normal([-20, -50], 0.02, (int(rng.integers(2, 30)), 2))
        stray = rng.normal(0, 40, (i % 3, 2))
        groups[f"r{i}"] = np.concatenate([near.round(2 if i % 2 else 9), stray]).tolist()
    rows = [(zip_, x, y) for zip_, samples in groups.items() for x, y in samples]
    points = spark.createDataFrame(rows, "zip string, x double, y double").groupBy("zip", "x", "y").agg(F.count(F.lit(1)).alias("n")).cache()
    found = {r.zip: r for r in positions.geometric_medians(points).collect()}
    assert set(found) == set(groups)
    for zip_, samples in groups.items():
        samples = np.array(samples)
        assert found[zip_].samples == len(samples)
        assert mean_distance((found[zip_].x, found[zip_].y), samples) <= least_mean_distance(samples) + 1e-6, zip_


def test_unsampled_zips_take_the_nearest_in_number(spark):
    zips = spark.createDataFrame([(z,) for z in ["00000", "00013", "00015", "00020", "99999", "123", "00013\n", "x"]], "zip string")
    sampled = spark.createDataFrame([(z,) for z in ["00010", "00020", "x", "0014"]], "zip string")
    found = dict(positions.source_zips(zips, sampled).collect())
    assert found == {"00000": "00010", "00013": "00010", "00015": "00010", "00020": "00020", "99999": "00020", "123": None, "00013\n": None, "x": "x"}
    alone = positions.source_zips(zips, sampled.limit(0)).collect()
    assert len(alone) == 8 and all(r.source_zip is None for r in alone)


def cuts_by_trying_all(x, price, shortest):
    def cost(cuts):
        return sum(((part - part.mean()) ** 2).sum() for part in np.split(x, cuts)) + price * len(cuts)

    allowed = [c for k in range(len(x) // shortest) for c in itertools.combinations(range(1, len(x)), k)
               if all(b - a >= shortest for a, b in itertools.pairwise([0, *c, len(x)]))]
    least = min(map(cost, allowed))
    return list(min((c for c in allowed if cost(c) <= least + 1e-9), key=lambda c: (len(c), c)))


def test_cuts_equal_brute_force_with_ties():
    rng = np.random.default_rng(3)
    for i in range(300):
        x = rng.integers(0, 3, int(rng.integers(4, 13))).astype(float) if i % 2 else rng.normal(0, 1, 12)
        price = float(rng.choice([0.0, 0.25, 0.5, 1.0, 2.0]))
        assert breaks.best_cuts(x, price, 2) == cuts_by_trying_all(x, price, 2), (x, price)


def test_planted_breaks_are_found_and_noise_has_none(spark):
    monday, rng, rows = dt.datetime(2022, 1, 3), np.random.default_rng(1), []
    for week in range(60):
        noise = float(rng.uniform(0.9, 1.1))
        rows += [("steady", monday + dt.timedelta(weeks=week, days=6, hours=23), Decimal(str(round(100 * noise, 2)))),
                 ("moved", monday + dt.timedelta(weeks=week), Decimal(str(round((100 if week < 25 else 300) * noise, 2))))]
    rows += [("once", monday, Decimal("5")), ("undated", None, Decimal("5"))]
    found = breaks.sales_breaks(spark.createDataFrame(rows, "category string, at timestamp_ntz, total decimal(11,2)")).collect()
    assert [(r.category, r.week_start) for r in found] == [("moved", dt.date(2022, 6, 27))]
    assert found[0].before == pytest.approx(100, rel=0.05) and found[0].after == pytest.approx(300, rel=0.05)


def test_changes_between_versions(spark):
    schema = "id string, a string, b string, month string"
    old = [("1", "x", None, "01"), ("2", "y", "z", "01"), ("3", "k", "k", "02"), ("3", "k", "k", "02"), ("4", None, None, None), ("5", "s", "s", "03")]
    new = [("1", None, "x", "01"), ("2", "y", "z", "01"), ("3", "k", "k", "02"), ("4", None, None, None), ("4", None, None, None), ("5", "s", "s", "03"), ("6", "", None, "04")]
    base = scratch_path(spark, "versions")
    for name, rows in {"old": old, "new": new, "mixed": new[::-1], "empty": []}.items():
        store_version(spark.createDataFrame(rows, schema), f"{base}/{name}", F.col("month"))

    def changes(a, b):
        return {tuple(r)[:4]: r.copies if r.change == "added" else -r.copies for r in changes_between(spark, f"{base}/{a}", f"{base}/{b}").collect()}

    net = Counter(new)
    net.subtract(old)
    assert changes("old", "new") == {row: n for row, n in net.items() if n}
    assert changes("new", "mixed") == {}
    assert changes("empty", "old") == dict(Counter(old)) and changes("old", "empty") == {row: -n for row, n in Counter(old).items()}
    read = [folder.rsplit("=")[1] for folder in changed_buckets(spark, f"{base}/old", f"{base}/new")[0]]
    assert read == ["b-", "b-01", "b-02"]  # the unchanged third month is not read


def test_late_lines_from_two_streams(spark, odd):
    """Each sitting brings files of one side or of both; a late line is reported once, as soon as its pair is complete."""
    base = scratch_path(spark, "late")
    tables = {t: read_feed(spark, odd, t) for t in ("order_items", "shop_orders")}
    halves = {t: [df.where(F.pmod(F.xxhash64("order_id", F.lit(t)), F.lit(2)) == h) for h in (0, 1)] for t, df in tables.items()}
    arrived = {t: df.limit(0) for t, df in tables.items()}
    for t, h in [("order_items", 0), ("shop_orders", 1), ("shop_orders", 0), ("order_items", 1), ("order_items", 0)]:
        number = len(list(arrived[t].inputFiles()))
        halves[t][h].select(*schemas.columns(t)).write.mode("append").parquet(f"{base}/{t}")
        other = "shop_orders" if t == "order_items" else "order_items"
        if arrived[other].isEmpty() and number == 0:
            spark.createDataFrame([], tables[other].schema).write.mode("append").parquet(f"{base}/{other}")
        arrived = {name: spark.read.schema(tables[name].schema).parquet(f"{base}/{name}") for name in tables}
        stream_late_dispatches(spark, f"{base}/order_items", f"{base}/shop_orders", f"{base}/late", f"{base}/checkpoint")
        reported = sorted(map(tuple, read_late_dispatches(spark, f"{base}/late").collect()))
        assert reported == sorted(map(tuple, late_lines(arrived["order_items"], arrived["shop_orders"]).collect()))
    assert reported
