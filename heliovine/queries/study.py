"""Queries that run stages of the study pipeline and read back their persisted output."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from heliovine.models.clusters import score_classes
from heliovine.operators.ranking import top_k
from heliovine.plans.radiation_reports import REPORTS as RADIATION_REPORTS
from heliovine.plans.rankings import POINTS_STAT_COLUMNS, PRICE_STAT_COLUMNS
from heliovine.plans.rankings import REPORTS as RANKED_REPORTS
from heliovine.queries.inputs import Inputs
from heliovine.schemas import MONTH_COLUMNS, REVIEW_TABLES
from heliovine.sources.literals import literal_table
from heliovine.sources.tables import find_table

# Maximum rows per report in an overview. The persisted reports are not truncated.
OVERVIEW_ROW_LIMIT = 100

COUNTRY_OVERVIEW_SQL = """
    WITH reviewed AS (SELECT country, count(*) AS n_reviews FROM reviews GROUP BY country),
    mapped AS (SELECT country, count(*) AS n_regions FROM regions GROUP BY country),
    enriched AS (
        SELECT country, count(*) AS n_enriched, avg(radiation_avg) AS radiation
        FROM enriched_reviews GROUP BY country
    )
    SELECT country, n_reviews, n_regions, coalesce(n_enriched, 0) AS n_enriched,
           radiation - (SELECT avg(radiation_avg) FROM stations WHERE usable) AS extra_radiation
    FROM reviewed JOIN mapped USING (country) LEFT JOIN enriched USING (country)
"""

REPORTS_BY_YEAR_SQL = """
    WITH reviewed AS (
        SELECT country, count(*) AS n_reviews, avg(points) AS points_mean FROM reviews GROUP BY ALL
    ), reported AS (
        SELECT country_code, int(obs_year) AS obs_year, count(*) AS n_reports,
               bigint(max(report_id)) AS last_report_id,
               avg(m07) FILTER (WHERE m07 >= 0 AND m07 < double('infinity')) AS july_mean
        FROM station_years GROUP BY ALL
    )
    SELECT country, obs_year, n_reviews, points_mean, n_reports, last_report_id, july_mean
    FROM reviewed JOIN countries USING (country) JOIN reported USING (country_code)
"""


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both review CSV files into CSV datasets of deduplicated valid reviews and regions."""
    study = Inputs(spark, data_dir).as_csv(REVIEW_TABLES).study("csv")
    return study.run("merge_reviews", "region_dimension").read("reviews")


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, assigning each distinct region an id starting from 1."""
    return Inputs(spark, data_dir).study("csv").run("region_dimension").read("regions")


def geocode_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each region from its latest geocoder hit, in resumable batches."""
    return (
        Inputs(spark, data_dir)
        .study("csv")
        .run("geocode_regions")
        .read("region_coordinates")
    )


def station_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the per-country CSV files into one row per station, with its annual mean."""
    study = Inputs(spark, data_dir).as_csv(["stations"]).study("csv")
    return study.run("station_scan").read("stations").drop(*MONTH_COLUMNS)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geocoded region the radiation of its nearest usable station in any country."""
    return (
        Inputs(spark, data_dir)
        .study("csv")
        .run("nearest_station")
        .read("region_radiation")
    )


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign review ids and enrich each review with its region's id and radiation."""
    return (
        Inputs(spark, data_dir)
        .study("csv")
        .run("enrich_reviews")
        .read("enriched_reviews")
    )


def ranked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six ranked reports and return the union of the first 100 rows of each."""
    study = Inputs(spark, data_dir).study().run("ranked_reports")
    reports = {name: study.read(name) for name in RANKED_REPORTS}
    previews = {
        name: top_k(df, ["row_number"], OVERVIEW_ROW_LIMIT)
        for name, df in reports.items()
    }
    output_columns = (
        "row_number",
        "country",
        "variety",
        "number_tested",
        "count_variety",
        *POINTS_STAT_COLUMNS,
        *PRICE_STAT_COLUMNS,
    )
    return _union_reports(previews).select("report", *output_columns)


def radiation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven radiation reports and return the union of the first 100 rows of each."""
    study = Inputs(spark, data_dir).study().run("radiation_reports")
    reports_df = _union_reports({name: study.read(name) for name in RADIATION_REPORTS})
    output_columns = (
        "position",
        "points",
        "country",
        "province",
        "variety",
        "winery",
        "price",
        "nb_tested",
    )
    radiation_col = coalesce("radiation", "avg_radiation").alias("radiation")
    return reports_df.filter(col("position") <= OVERVIEW_ROW_LIMIT).select(
        "report", *output_columns, radiation_col
    )


def kmeans_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the persisted reviews into low and high score classes with k-means."""
    return score_classes(
        Inputs(spark, data_dir).study().run("merge_reviews").read("reviews")
    )


def full_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage, write all 13 reports and return the row count after each step."""
    row_counts = Inputs(spark, data_dir).study().run().row_counts()
    return literal_table(spark, list(row_counts.items()), "stage string, n_rows bigint")


def sql_over_view(
    spark: SparkSession, data_dir: str, statement: str = COUNTRY_OVERVIEW_SQL
) -> DataFrame:
    """Run SQL on the persisted datasets; by default, country radiation versus the station mean."""
    return Inputs(spark, data_dir).study().run("enrich_reviews").sql(statement)


def sql_over_files(
    spark: SparkSession,
    data_dir: str,
    statement: str = REPORTS_BY_YEAR_SQL,
    views: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run SQL on CSV files and the persisted reviews; by default, yearly reports by country."""
    inputs = Inputs(spark, data_dir)
    if views is None:
        table_names = ("countries", "station_years")
        csv_dir = inputs.as_csv(table_names).data_dir
        views = {name: find_table(spark, csv_dir, name).path for name in table_names}
    return inputs.study().run("merge_reviews").sql(statement, views)


def _union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (df.withColumn("report", lit(name)) for name, df in reports.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
