"""City and country statistics: regional income, size classes and rankings."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.aggregates import weighted_total
from silverline.operators.cleaning import bucketize
from silverline.operators.ordering import arg_max, first_rows, with_position
from silverline.session import table_path

# Population bounds of the Medium class, both inclusive.
SMALL_BELOW = 25_000_000
LARGE_ABOVE = 150_000_000


def read_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "city_stats"))


def read_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "country_stats"))


def region_income(cities: DataFrame) -> DataFrame:
    """Per region: the sum of population times average income, in 64 bits."""
    return weighted_total(cities, ["region"], "population", "average_income", "total_income")


def region_total_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total income per region."""
    return region_income(read_cities(spark, sf_dir))


def largest_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The country with the greatest population (ties to the first name)."""
    return arg_max(read_countries(spark, sf_dir), "country", "population")


def size_classes(countries: DataFrame) -> DataFrame:
    """Small / Medium / Large labels and a position from most to least populous."""
    labelled = bucketize(countries, "population", SMALL_BELOW, LARGE_ABOVE,
                         output="population_category")
    order = [F.desc_nulls_last("population"), F.asc("country")]
    return with_position(labelled, order).select(
        "position", "country", "capital", "population", "population_category")


def country_size_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every country labelled by size and numbered from most to least populous."""
    return size_classes(read_countries(spark, sf_dir))


def country_first_rows(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` countries by name."""
    return first_rows(read_countries(spark, sf_dir), n, [F.asc("country")])


def main(argv: list[str] | None = None) -> None:
    """Batch job entry point: ``spark-submit .../places.py --input DIR --output DIR``."""
    parser = argparse.ArgumentParser(description="Total income per region")
    parser.add_argument("--input", required=True, help="folder holding city_stats.parquet")
    parser.add_argument("--output", required=True, help="folder for the result table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("region_total_income").getOrCreate()
    region_total_income(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()


# Check SQL (DuckDB, tables as views under their names).
REGION_INCOME_SQL = """
SELECT region, CAST(sum(CAST(population AS BIGINT) * CAST(average_income AS BIGINT)) AS BIGINT) AS total_income
FROM city_stats GROUP BY region
"""

LARGEST_COUNTRY_SQL = """
SELECT country, population FROM country_stats WHERE population IS NOT NULL
ORDER BY population DESC, country LIMIT 1
"""

SIZE_CLASSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, country) AS INTEGER) AS position,
       country, capital, population,
       CASE WHEN population < 25000000 THEN 'Small'
            WHEN population BETWEEN 25000000 AND 150000000 THEN 'Medium' ELSE 'Large' END
         AS population_category
FROM country_stats
"""

FIRST_ROWS_SQL = "SELECT country, capital, population FROM country_stats ORDER BY country LIMIT 5"
