"""Multi-level summaries: a rollup along the hotel key, a party-size cube and a
continent-to-continent matrix.

Rollup and cube expand each row once per grouping set inside the map stage and
aggregate partially before the shuffle, so the exchange carries partial
counts, not expanded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.schema import HOTEL_KEY
from stayflow.sources.tables import read_searches

HOTEL_CONTINENTS = list(range(7))


def _counts():
    return [
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("is_booking") == 1, 1)).alias("bookings"),
    ]


def rollup_hotel_counts(searches: DataFrame) -> DataFrame:
    """Searches and bookings at four levels: total, continent, country, market."""
    agg = searches.rollup(*HOTEL_KEY).agg(
        *_counts(), *[F.grouping(c).alias(f"_g_{c}") for c in HOTEL_KEY]
    )
    level = (F.lit(len(HOTEL_KEY)) - sum(F.col(f"_g_{c}").cast("int") for c in HOTEL_KEY)).cast("int")
    return agg.select(*HOTEL_KEY, level.alias("level"), "searches", "bookings")


def party_size_cube(searches: DataFrame) -> DataFrame:
    """Searches and bookings over every grouping of adults and children."""
    agg = searches.cube("srch_adults_cnt", "srch_children_cnt").agg(
        *_counts(),
        (F.grouping("srch_adults_cnt") == 1).alias("adults_all"),
        (F.grouping("srch_children_cnt") == 1).alias("children_all"),
    )
    return agg.select("srch_adults_cnt", "srch_children_cnt", "adults_all", "children_all", "searches", "bookings")


def continent_flow_matrix(searches: DataFrame, continents: list[int] = HOTEL_CONTINENTS) -> DataFrame:
    """Rows from each storefront continent, pivoted one column per hotel continent."""
    return searches.groupBy("posa_continent").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col("hotel_continent") == c, 1)).alias(f"to_{c}") for c in continents],
    )


def rollup_hotel_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_hotel_counts(read_searches(spark, tables_dir))


def party_size_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_size_cube(read_searches(spark, tables_dir))


def continent_flow_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_flow_matrix(read_searches(spark, tables_dir))


ROLLUP_HOTEL_COUNTS_SQL = """
SELECT hotel_continent, hotel_country, hotel_market,
       CAST(3 - grouping(hotel_continent) - grouping(hotel_country) - grouping(hotel_market) AS INTEGER) AS level,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM hotel_searches GROUP BY ROLLUP (hotel_continent, hotel_country, hotel_market)
"""

PARTY_SIZE_CUBE_SQL = """
SELECT srch_adults_cnt, srch_children_cnt, grouping(srch_adults_cnt) = 1 AS adults_all,
       grouping(srch_children_cnt) = 1 AS children_all,
       count(*) AS searches, count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM hotel_searches GROUP BY CUBE (srch_adults_cnt, srch_children_cnt)
"""

CONTINENT_FLOW_MATRIX_SQL = "SELECT posa_continent, count(*) AS total, " + ", ".join(
    f"count(*) FILTER (WHERE hotel_continent = {c}) AS to_{c}" for c in HOTEL_CONTINENTS
) + " FROM hotel_searches GROUP BY posa_continent"
