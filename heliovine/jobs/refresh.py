"""Incrementally refresh a completed study with new reviews and geocoder pages, preserving ids."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from heliovine.jobs.stages import STAGES, Workspace
from heliovine.jobs.study import Study
from heliovine.operators.joins import lookup_join, find_new_rows
from heliovine.operators.ranking import latest_per_key, with_row_number, sort
from heliovine.plans import enrichment, geocoding, regions, reviews
from heliovine.schemas import REGION_LEVELS, REVIEW_COLUMNS
from heliovine.sources.datasets import AppendOnlyTable
from heliovine.sources.scratch import store

FIRST_RUN_MARKER = "_first_run"


class IncrementalRefresh:
    """Applies a named batch of raw review tables and geocoder pages to a study.

    Apart from id assignment, the resulting datasets and reports match a full run over all the data.
    Each stage is idempotent and writes a marker on completion. To resume after a failure, apply
    the same batch again.
    """

    def __init__(
        self,
        study: Study,
        name: str,
        raw_reviews: Sequence[DataFrame],
        pages: DataFrame,
    ):
        self.study = study
        self.name = name
        self.raw_reviews = raw_reviews
        self.pages = pages
        # Scope ids to a fingerprint of the study's input tables, since changing them reassigns ids.
        space = study.space_of("radiation_reports")
        fingerprint = hashlib.sha256(
            repr(sorted(space.sources.items())).encode()
        ).hexdigest()[:16]
        folder = space.dataset("arrivals").folder / fingerprint
        self.numbered = AppendOnlyTable(folder / "numbered_reviews")
        self.progress = folder / "progress" / name

    def apply(self) -> Study:
        """Run any unfinished study stages, then update the study's datasets with this batch."""
        self.study.run()
        if not self.numbered.has(FIRST_RUN_MARKER):
            self.numbered.append(
                FIRST_RUN_MARKER, _assign_initial_ids(self.study.space)
            )
        if not self.numbered.has(self.name):
            incoming_dfs = [
                store(df.select(*REVIEW_COLUMNS)) for df in self.raw_reviews
            ]
            new_df = reviews.merge_files(incoming_dfs, known=self.numbered.read())
            self.numbered.append(
                self.name,
                with_row_number(new_df, "id", start=self.numbered.count() + 1),
            )

        update_handlers: dict[str, Callable[[Workspace], None]] = {
            "merge_reviews": self._update_reviews,
            "region_dimension": self._update_regions,
            "found_places": self._update_places,
            "enrich_reviews": self._update_enriched,
        }
        for name, stage in STAGES.items():
            if name != "station_scan" and not (self.progress / name).exists():
                update_handlers.get(name, stage.run)(self.study.space_of(name))
                (self.progress / name).touch()
        return self.study

    def _update_reviews(self, space: Workspace) -> None:
        dataset = space.dataset("reviews")
        raw_count_file = self.progress / "raw_rows"
        if not raw_count_file.exists():
            n_incoming = sum(df.count() for df in self.raw_reviews)
            raw_count_file.create_text(str(dataset.facts()["raw_rows"] + n_incoming))
        reviews_df = self.numbered.read().select(*REVIEW_COLUMNS)
        dataset.replace(
            reviews_df, space.sources, raw_rows=int(raw_count_file.read_text())
        )

    def _update_regions(self, space: Workspace) -> None:
        dataset = space.dataset("regions")
        incoming_df = regions.distinct_regions(self.numbered.read(self.name))
        new_df = find_new_rows(incoming_df, dataset.read(), REGION_LEVELS)
        numbered_df = regions.assign_region_ids(
            new_df, start=dataset.facts()["n_rows"] + 1
        )
        space.store("regions", dataset.read().unionByName(numbered_df))

    def _update_places(self, space: Workspace) -> None:
        places_df = space.read("places").unionByName(geocoding.found_places(self.pages))
        space.store(
            "places", latest_per_key(places_df, ["place"], geocoding.PAGE_PRECEDENCE)
        )

    def _update_enriched(self, space: Workspace) -> None:
        regions_df = space.read("regions")
        matched_regions_df = enrichment.attach_radiation(
            regions_df, space.read("region_radiation")
        )
        lookup_df, join_key = regions.prepare_region_lookup(
            matched_regions_df, regions_df
        )
        enriched_df = lookup_join(
            regions.with_hash(self.numbered.read()),
            lookup_df,
            join_key,
            unshuffled=True,
        )
        output_df = enriched_df.select(
            "id", "id_region", "radiation_avg", *REVIEW_COLUMNS
        )
        space.store("enriched_reviews", sort(output_df, ["id"]))


def _assign_initial_ids(space: Workspace) -> DataFrame:
    """Return all stored reviews with ids, assigning unused ids to those without radiation data."""
    enriched_df = space.read("enriched_reviews").select("id", *REVIEW_COLUMNS)
    all_ids_df = space.spark.range(1, space.dataset("reviews").facts()["n_rows"] + 1)
    unused_ids_df = all_ids_df.join(enriched_df, "id", "left_anti")
    matched_regions_df = space.read("region_radiation").select(*REGION_LEVELS)
    lookup_df, join_key = regions.prepare_region_lookup(
        matched_regions_df, space.read("regions")
    )
    hashed_df = regions.with_hash(space.read("reviews"))
    unmatched_df = lookup_join(
        hashed_df, lookup_df, join_key, "left_anti", unshuffled=True
    ).select(*REVIEW_COLUMNS)
    assigned_df = (
        with_row_number(unused_ids_df, "turn")
        .join(with_row_number(unmatched_df, "turn"), "turn")
        .drop("turn")
    )
    return enriched_df.unionByName(assigned_df)
