"""Streaming jobs that consume the review message feed. Late messages are never dropped."""

from pyspark.sql import DataFrame

from heliovine.functions.periods import more_than_hours_after, utc_period_start
from heliovine.operators.columns import aliased_exprs
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized
from heliovine.plans import enrichment, rankings, reviews
from heliovine.schemas import REVIEW_COLUMNS
from heliovine.sources.datasets import AppendOnlyTable, Dataset, KeyedTable
from heliovine.sources.folders import Location
from heliovine.sources.scratch import cached
from heliovine.streaming.job import StreamJob
from heliovine.streaming.repeats import deduplicate_stream

LATE_AFTER_HOURS = 24


class ReviewMergeJob(StreamJob):
    """Appends the first occurrence of each valid review to ``reviews``.

    The state store holds only a digest, score and price per review, not the review text.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.reviews = AppendOnlyTable(folder / "reviews")

    def transform(self, stream: DataFrame) -> DataFrame:
        keyed_df = reviews.select_with_dedup_key(
            reviews.valid_rows([stream]), REVIEW_COLUMNS
        )
        return deduplicate_stream(keyed_df, reviews.DEDUP_KEY).drop("text_digest")

    def save(self, batch_name: str, df: DataFrame) -> None:
        self.reviews.append(batch_name, df)

    def is_saved(self, batch_name: str) -> bool:
        return self.reviews.has(batch_name)


class VarietyRankingJob(StreamJob):
    """Overwrites ``ranking`` after each batch, using running aggregates of deduplicated reviews."""

    output_mode = "complete"

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.ranking = Dataset(folder / "ranking")

    def transform(self, stream: DataFrame) -> DataFrame:
        keyed_df = reviews.select_with_dedup_key(
            reviews.valid_rows([stream]), ["variety"]
        )
        return rankings.score_stats(
            deduplicate_stream(keyed_df, reviews.DEDUP_KEY), ["variety"]
        )

    def save(self, batch_name: str, df: DataFrame) -> None:
        with cached(df):
            self.ranking.replace(rankings.best_varieties(df))


class MonthlyScoresJob(StreamJob):
    """Upserts message aggregates per country and UTC publication month into ``months``."""

    output_mode = "update"

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.months = KeyedTable(folder / "months", ["month_start", "country"])

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = reviews.valid_rows(
            [stream], keep=["message_id", "published_at", "received_at"]
        )
        time_exprs = aliased_exprs(
            month_start=utc_period_start("published_at", "month"),
            is_late=more_than_hours_after(
                "received_at", "published_at", LATE_AFTER_HOURS
            ),
        )
        dated_df = valid_df.filter("published_at IS NOT NULL")
        messages_df = dated_df.selectExpr(
            "message_id", "country", "points", "price", *time_exprs
        )
        return aggregate_by(
            deduplicate_stream(messages_df, ["message_id"]),
            ["month_start", "country"],
            n_messages="count(*)",
            n_late="count_if(is_late)",
            points_mean="avg(points)",
            price_mean="avg(price)",
        )

    def save(self, batch_name: str, df: DataFrame) -> None:
        self.months.upsert(batch_name, df)

    def is_saved(self, batch_name: str) -> bool:
        return self.months.has(batch_name)


class ReviewEnrichmentJob(StreamJob):
    """Appends each valid message once: to ``enriched`` if a station matches, else ``unlocated``.

    ``by_place`` comes from :func:`heliovine.plans.enrichment.place_stations`, so the station
    search runs once before the stream starts and each batch needs only a lookup join.
    """

    def __init__(self, folder: Location, by_place: Sized):
        super().__init__(folder)
        self.by_place = by_place.select("place", "station_id", "radiation_avg")
        self.enriched = AppendOnlyTable(folder / "enriched")
        self.unlocated = AppendOnlyTable(folder / "unlocated")

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            reviews.valid_rows([stream], keep=["message_id"]), ["message_id"]
        )

    def save(self, batch_name: str, df: DataFrame) -> None:
        with cached(enrichment.join_by_place(df, self.by_place, "left")) as joined_df:
            unmatched_df = joined_df.filter("station_id IS NULL").drop(
                "station_id", "radiation_avg"
            )
            self.enriched.append(batch_name, joined_df.filter("station_id IS NOT NULL"))
            self.unlocated.append(batch_name, unmatched_df)

    def is_saved(self, batch_name: str) -> bool:
        return self.unlocated.has(batch_name)
