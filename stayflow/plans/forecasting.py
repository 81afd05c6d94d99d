"""Forecasting daily demand from the search log."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.time import utc_date
from stayflow.sources.tables import read_searches

#: Days before the end of the log whose level tells of growth or decline.
RECENT_DAYS = 91


def _cells(day: dt.date, last: dt.date) -> dict[str, int]:
    """Where a day falls in each pattern: weekday, month of the year, and the recent days or those before."""
    return {"weekday": day.isoweekday() % 7 + 1, "month": day.month, "recent": 1 + (day > last - dt.timedelta(RECENT_DAYS))}


def daily_demand_forecast(searches: DataFrame, first: dt.date, last: dt.date, group: str = "hotel_country") -> DataFrame:
    """Expected rows per ``group`` and day from ``first`` to ``last``, learned from the rows before ``first``.

    Every group has a level, and patterns over weekdays, months and recent days. A pattern is trusted as far as it
    varies beyond chance, over all groups: each deviation is shrunk by the share of its variance that isn't chance. So
    rare groups keep to their level, and busy ones follow their season. Null groups and times don't count; a group
    without earlier rows gets no forecast.
    """
    day = utc_date(F.col("date_time"))
    known = searches.where(F.col(group).isNotNull()).select(group, day.alias("day")).where(F.col("day") < F.lit(first))
    begin, end = known.agg(F.min("day"), F.max("day")).first()
    if begin is None:
        return searches.sparkSession.createDataFrame([], f"{group} {dict(searches.dtypes)[group]}, day date, forecast double")

    # One pass counts each group's rows in every cell of every pattern.
    days = Counter(c for i in range((end - begin).days + 1) for c in _cells(begin + dt.timedelta(i), end).items())
    recent = F.when(F.col("day") > F.lit(end - dt.timedelta(RECENT_DAYS)), 2).otherwise(1)
    place = {"weekday": F.dayofweek("day"), "month": F.month("day"), "recent": recent}
    cells = sorted(days)
    counts = [F.count_if(place[pattern] == cell).alias(f"{pattern}{cell}") for pattern, cell in cells]
    levels = known.groupBy(group).agg((F.count("*") / ((end - begin).days + 1)).alias("level"), *counts)

    # Variance of a cell's rate beyond that of counts of independent searches, as a part of the level squared.
    def expected(cell: tuple[str, int]) -> Column:
        return F.col("level") * days[cell]

    def beyond(pattern: str) -> Column:
        own = [c for c in cells if c[0] == pattern]
        excess = sum((F.pow(F.col(f"{c[0]}{c[1]}") - expected(c), 2) - expected(c) for c in own), F.lit(0.0))
        return (F.sum(excess) / F.sum(sum((F.pow(expected(c), 2) for c in own), F.lit(0.0)))).alias(pattern)

    spread = levels.agg(*map(beyond, place)).first().asDict()

    def factor(cell: tuple[str, int]) -> Column:
        variance = max(0.0, spread[cell[0]])
        trust = variance * expected(cell) / (variance * expected(cell) + 1)
        return 1 + trust * (F.col(f"{cell[0]}{cell[1]}") / expected(cell) - 1)

    factors = levels.select(group, "level", *(factor(c).alias(f"{c[0]}{c[1]}") for c in cells))
    forecasts = []
    for ahead in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
        rate = F.col("level")
        for pattern, cell in (_cells(ahead, end) | {"recent": 2}).items():
            rate = rate * F.col(f"{pattern}{cell}") if (pattern, cell) in days else rate
        forecasts.append(F.struct(F.lit(ahead).alias("day"), rate.alias("forecast")))
    return factors.select(group, F.explode(F.array(*forecasts)).alias("ahead")).select(group, "ahead.*")


def hotel_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily searches expected for each hotel country in the last quarter of 2014, from the log before it."""
    return daily_demand_forecast(read_searches(spark, tables_dir), dt.date(2014, 10, 1), dt.date(2014, 12, 31))
