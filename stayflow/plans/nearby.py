"""The nearest other destinations of each destination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Space is halved up to so many times; the smallest cells are some 12 m wide.
LEVELS = 20


def _distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places in radians."""
    half = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cells(level: Column) -> list[Column]:
    """A place's cell in each direction, where the cube around the earth is halved ``level`` times."""
    at = (F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat"))
    return [F.least(F.floor((x + 1) / 2 * F.pow(F.lit(2.0), level)), F.pow(F.lit(2.0), level) - 1).cast("long") for x in at]


def nearby_destinations(lookups: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of each destination (``srch_destination_id``, ``name``, ``latitude``, ``longitude``).

    Ranks go by distance, then by id. Places without a valid position don't take part. Each place looks around in
    cells just large enough that its own holds more than ``k`` destinations: none of the nearest can lie more than a
    cell's diagonal away, so two cells in each direction hold them all, and no place is compared with the whole earth
    unless it lies all alone. Of destinations at the same place, only the first ``k`` + 1 can be near to any other.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lookups.where(F.col("srch_destination_id").isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))
    # The 180th meridian and the poles have several longitudes for one place.
    one_lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    placed = valid.select("srch_destination_id", "name", F.radians(lat + 0.0).alias("lat"), F.radians(one_lon + 0.0).alias("lon"))
    by_id = Window.partitionBy("lat", "lon").orderBy("srch_destination_id")
    first = placed.withColumn("_turn", F.row_number().over(by_id)).where(F.col("_turn") <= k + 1).drop("_turn")

    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    levels = first.select("*", level)
    levels = levels.select("*", F.struct(*[c.alias(a) for c, a in zip(_cells(F.col("level")), "xyz")]).alias("cell"))
    crowded = levels.groupBy("level", "cell").agg(F.count("*").alias("_n")).where(F.col("_n") > k)
    finest = levels.join(crowded, ["level", "cell"]).groupBy("lat", "lon").agg(F.max("level").alias("level"))
    # With k destinations or fewer on the whole earth, no cell is crowded and the largest serves all.
    looking = first.select("lat", "lon").distinct().join(finest, ["lat", "lon"], "left").fillna(0, ["level"])
    around = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    for axis, cell in zip("xyz", _cells(F.col("level"))):
        looking = looking.withColumn(axis, cell).withColumn("_step", around).withColumn(axis, F.col(axis) + F.col("_step"))
    looking = looking.select("lat", "lon", "level", F.struct("x", "y", "z").alias("cell"))
    others = levels.select(
        "level", "cell", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
        F.col("srch_destination_id").alias("nearby_id"), F.col("name").alias("nearby_name"),
    )
    away = _distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")).alias("distance_km")
    found = looking.join(others, ["level", "cell"]).select("lat", "lon", "nearby_id", "nearby_name", away)
    nearest = Window.partitionBy("lat", "lon").orderBy("distance_km", "nearby_id")
    found = found.withColumn("_turn", F.row_number().over(nearest)).where(F.col("_turn") <= k + 1).drop("_turn")

    pairs = placed.join(found, ["lat", "lon"]).where(F.col("nearby_id") != F.col("srch_destination_id"))
    own = Window.partitionBy("srch_destination_id").orderBy("distance_km", "nearby_id")
    ranked = pairs.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return ranked.select("srch_destination_id", "name", "rank", "nearby_id", "nearby_name", "distance_km")
