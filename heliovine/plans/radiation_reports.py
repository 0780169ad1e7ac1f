"""SQL reports on score, price and radiation, over reviews enriched with ``radiation_avg``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heliovine.functions.numbers import round_decimal, settled
from heliovine.operators.ranking import with_row_number, sort, top_k
from heliovine.schemas import REGION_LEVELS


@dataclass(frozen=True)
class Report:
    """A SQL statement over ``{reviews}``, with a sort order and an optional row limit.

    The ``hidden`` columns are used for sorting but dropped from the output.
    """

    statement: str
    order: tuple[str, ...]
    hidden: tuple[str, ...] = ()
    limit: int | None = None

    def run(
        self, enriched_reviews: DataFrame, position_column: str | None = None
    ) -> DataFrame:
        """Return the sorted report. An optional ``position_column`` records the order for storage."""
        result = enriched_reviews.sparkSession.sql(
            self.statement, reviews=enriched_reviews
        )
        if self.limit is not None:
            result = top_k(result, self.order, self.limit, position_column)
        elif position_column is not None:
            result = with_row_number(result, position_column, self.order)
        else:
            result = sort(result, self.order)
        return result.drop(*self.hidden)


_MEAN_RADIATION_SQL = f"{round_decimal('avg(radiation_avg)')} AS radiation"

_RADIATION_STATS_SQL = f"""
    {round_decimal('max(radiation_avg)')} AS max_radiation,
    {round_decimal('min(radiation_avg)')} AS min_radiation,
    {round_decimal('stddev_samp(radiation_avg)')} AS stddev_radiation"""

_PRICE_AND_SCORE_STATS_SQL = f"""
    max(price) AS max_price,
    min(price) AS min_price,
    max(points) AS max_points,
    min(points) AS min_points,
    {round_decimal('stddev_samp(points)')} AS stddev_points,
    {round_decimal('stddev_samp(price)')} AS stddev_price"""


def _extreme_score_reviews_sql(agg_func: str) -> str:
    """Return SQL for the priced reviews at the ``min`` or ``max`` score.

    That score is computed over all reviews, including those without a price.
    """
    score_subquery = f"(SELECT {agg_func}(points) FROM {{reviews}})"
    return f"{{reviews}} WHERE price IS NOT NULL AND points = {score_subquery}"


PRICE_BY_POINTS = Report(
    f"""
    SELECT points, count(*) AS nb_tested, {_MEAN_RADIATION_SQL},
           {round_decimal('avg(price)')} AS avg_price,
           {round_decimal('stddev_samp(price)')} AS stddev_price,
           max(price) AS max_price, min(price) AS min_price
    FROM {{reviews}} GROUP BY ALL
    """,
    order=("points",),
)

RADIATION_BY_POINTS = Report(
    f"""
    SELECT points, count(*) AS nb_tested, {_RADIATION_STATS_SQL},
           {round_decimal('avg(radiation_avg)')} AS avg_radiation
    FROM {{reviews}} GROUP BY ALL
    """,
    order=("points",),
)

VARIETY_PROFILE = Report(
    f"""
    SELECT variety, {_MEAN_RADIATION_SQL}, count(*) AS nb_tested,
           {round_decimal('avg(points)')} AS avg_points,
           {_RADIATION_STATS_SQL}, {_PRICE_AND_SCORE_STATS_SQL}
    FROM {{reviews}} GROUP BY ALL
    """,
    order=("nb_tested DESC", "variety"),
    limit=30,
)

WINERY_PROFILE = Report(
    f"""
    SELECT {', '.join(REGION_LEVELS)}, variety, winery, {_MEAN_RADIATION_SQL}, count(*) AS nb_tested,
           {_RADIATION_STATS_SQL}, {_PRICE_AND_SCORE_STATS_SQL}
    FROM {{reviews}} GROUP BY ALL
    """,
    order=("nb_tested DESC", *REGION_LEVELS, "variety", "winery"),
    limit=20,
)

LOWEST_SCORE_GROUPS = Report(
    f"""
    SELECT {', '.join(REGION_LEVELS)}, {_MEAN_RADIATION_SQL}, variety, count(*) AS nb_tested
    FROM {_extreme_score_reviews_sql('min')} GROUP BY ALL
    """,
    order=("nb_tested DESC", *REGION_LEVELS, "variety"),
    hidden=("region_1", "region_2"),
    limit=20,
)

TOP_SCORE_ROWS = Report(
    f"""
    SELECT country, points, province, price, {round_decimal('radiation_avg')} AS radiation
    FROM {_extreme_score_reviews_sql('max')}
    """,
    order=("price", "country", "province", "radiation"),
    limit=20,
)

RADIATION_BY_COUNTRY = Report(
    f"""
    SELECT country, {_MEAN_RADIATION_SQL}, count(*) AS nb_tested,
           {settled('avg(radiation_avg)')} AS precise_radiation
    FROM {{reviews}} GROUP BY ALL
    """,
    order=("precise_radiation DESC", "country"),
    hidden=("precise_radiation",),
)

# The study's output reports, keyed by name.
REPORTS = {
    "price_by_points": PRICE_BY_POINTS,
    "radiation_by_points": RADIATION_BY_POINTS,
    "variety_profile": VARIETY_PROFILE,
    "winery_profile": WINERY_PROFILE,
    "lowest_score_groups": LOWEST_SCORE_GROUPS,
    "top_score_rows": TOP_SCORE_ROWS,
    "radiation_by_country": RADIATION_BY_COUNTRY,
}
