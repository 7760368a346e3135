"""One trustworthy position for every ZIP prefix, from its own GPS samples or those of the nearest ZIP that has any.

The position is the geometric median: the point with the least mean distance to the samples.  A few samples far from the rest hardly
move it, while they drag a mean across the country.  All ZIPs are solved together, in rounds.  A round measures a few trial points per
ZIP in one aggregation, so even a ZIP holding a third of all samples is reduced before the shuffle, and ends the ZIPs whose best
point is proven good enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import scratch_path

#: Largest excess of the mean distance over the least possible, in degrees.
TOLERANCE = 5e-7
MAX_ROUNDS = 200


def source_zips(zips: DataFrame, sampled: DataFrame) -> DataFrame:
    """For each of ``zips``, the sampled ZIP that stands for it: itself, else the nearest in number, the smaller on a tie.

    Both frames hold distinct ZIPs in a column ``zip``.  Only ZIPs of exactly five digits have neighbours.  There are at most 100,000
    of those, so the one task that orders them stays small whatever the number of customers.
    """
    known = zips.select("zip", F.lit(True).alias("wanted")).join(sampled.select("zip", F.col("zip").alias("own")), "zip", "full")
    numbered = known.where(F.col("zip").rlike(r"\A[0-9]{5}\z")).withColumn("code", F.col("zip").cast("int"))
    below = F.last("own", ignorenulls=True).over(Window.orderBy("code"))
    above = F.last("own", ignorenulls=True).over(Window.orderBy(F.col("code").desc()))
    sides = numbered.withColumn("below", below).withColumn("above", above)
    nearer_above = F.col("above").cast("int") - F.col("code") < F.col("code") - F.col("below").cast("int")
    nearest = F.when(F.col("below").isNull() | nearer_above, F.col("above")).otherwise(F.col("below"))
    near = sides.where("wanted AND own IS NULL").select("zip", nearest.alias("near"))
    return known.where("wanted").join(near, "zip", "left").select("zip", F.coalesce("own", "near").alias("source_zip"))


def _measure(points: DataFrame, trials: DataFrame) -> DataFrame:
    """Per ZIP, its best trial point with the pull of the samples on it and the curvature around it."""
    at = points.join(trials, "zip").select("zip", "x", "y", "n", F.explode("trials").alias("at"))
    at = at.select("zip", "x", "y", "n", F.col("at.x").alias("px"), F.col("at.y").alias("py"))
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    at = at.withColumn("dx", dx).withColumn("dy", dy).withColumn("d", F.sqrt(dx * dx + dy * dy))
    n, away = F.col("n"), F.nullif("d", F.lit(0.0))
    cubed = away * away * away
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    measured = at.groupBy("zip", "px", "py").agg(
        F.sum("n").alias("samples"), F.sum(n * F.col("d")).alias("far"), total(F.when(F.col("d") == 0, n).cast("double")).alias("here"),
        total(n / away).alias("weight"), total(n * F.col("dx") / away).alias("gx"), total(n * F.col("dy") / away).alias("gy"),
        total(n * F.col("dy") * F.col("dy") / cubed).alias("hxx"), total(n * F.col("dx") * F.col("dx") / cubed).alias("hyy"),
        total(-n * F.col("dx") * F.col("dy") / cubed).alias("hxy"),
        F.min_by("x", away).alias("near_x"), F.min_by("y", away).alias("near_y"))
    pull = F.sqrt(F.col("gx") * F.col("gx") + F.col("gy") * F.col("gy"))
    free = F.greatest(pull - F.col("here"), F.lit(0.0))
    # The best point is at most twice the mean distance away, and the mean distance falls at most by this slope on the way there.
    excess = 2 * F.col("far") / F.col("samples") * free / F.col("samples")
    measured = measured.withColumn("free", F.coalesce(free / F.nullif(pull, F.lit(0.0)), F.lit(0.0))).withColumn("done", excess <= TOLERANCE)
    best = F.min_by(F.struct(*measured.columns), F.struct(~F.col("done"), F.col("far"), F.col("px"), F.col("py")))
    return measured.groupBy("zip").agg(best.alias("best")).select("best.*")


def _next_trials() -> Column:
    """A Newton step, a step to the weighted mean (never worse than the present point) and the nearest sample."""
    gx, gy, free = F.col("gx"), F.col("gy"), F.col("free")
    det = F.col("hxx") * F.col("hyy") - F.col("hxy") * F.col("hxy")
    curved = F.when(det > 1e-12 * F.col("hxx") * F.col("hyy"), det)
    mean_x, mean_y = (F.try_divide(g * free, F.col("weight")) for g in (gx, gy))
    newton_x = F.coalesce((F.col("hyy") * gx - F.col("hxy") * gy) * free / curved, 2 * mean_x)
    newton_y = F.coalesce((F.col("hxx") * gy - F.col("hxy") * gx) * free / curved, 2 * mean_y)
    point = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    return F.array_distinct(F.array(
        point(F.col("px") + newton_x, F.col("py") + newton_y), point(F.col("px") + mean_x, F.col("py") + mean_y),
        point(F.col("near_x"), F.col("near_y"))))


def geometric_medians(points: DataFrame) -> DataFrame:
    """The geometric median (``x``, ``y``) and number of samples of each ``zip``, from its ``points`` (``zip``, ``x``, ``y``, ``n`` times).

    Its mean distance to the samples is at most ``TOLERANCE`` above the least possible.  ``points`` is read once per round, so pass a
    stored table.
    """
    spark = points.sparkSession
    path = scratch_path(spark, "medians")
    middle = F.struct(F.percentile_approx("x", 0.5).alias("x"), F.percentile_approx("y", 0.5).alias("y"))
    trials = points.groupBy("zip").agg(F.array(middle).alias("trials"))
    rounds = []
    for number in range(MAX_ROUNDS):
        rounds.append(f"{path}/round={number}")
        _measure(points, trials).withColumn("trials", _next_trials()).write.parquet(rounds[-1])
        open_ones = spark.read.parquet(rounds[-1]).where("NOT done")
        if open_ones.isEmpty():
            solved = spark.read.parquet(*rounds).where("done")
            return solved.select("zip", F.col("px").alias("x"), F.col("py").alias("y"), "samples")
        trials = open_ones.select("zip", "trials")
    raise RuntimeError(f"no median within {MAX_ROUNDS} rounds for some ZIPs; see {rounds[-1]}")


def locate_zips(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """The position of every ZIP prefix of customers and sellers, and the ZIP whose samples it comes from.

    Samples without ZIP, latitude or longitude tell nothing.  A ZIP that neither has samples nor a neighbour with some has no position.
    """
    spark = geolocation.sparkSession
    prefix = "zip_code_prefix"
    zips = customers.select(F.col(f"customer_{prefix}").alias("zip")).union(sellers.select(f"seller_{prefix}")).where("zip IS NOT NULL").distinct()
    samples = geolocation.select(F.col(f"geolocation_{prefix}").alias("zip"), F.col("geolocation_lat").cast("double").alias("x"),
                                 F.col("geolocation_lng").cast("double").alias("y")).dropna()
    path = scratch_path(spark, "zip-positions")
    samples.groupBy("zip", "x", "y").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    source_zips(zips, points.select("zip").distinct()).write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")
    used = points.join(sources.select(F.col("source_zip").alias("zip")).distinct(), "zip", "left_semi")
    medians = geometric_medians(used).withColumnRenamed("zip", "source_zip")
    return sources.join(medians, "source_zip", "left").select(
        F.col("zip").alias(prefix), "source_zip", F.coalesce("samples", F.lit(0)).alias("samples"), F.col("x").alias("lat"), F.col("y").alias("lng"))
