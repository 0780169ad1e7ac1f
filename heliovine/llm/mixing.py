"""Temperature-based source mixing within a token budget.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural
proportions and 0 weights all sources equally. Bisection finds the exponent that gives the target
entropy, and increases it if a source would otherwise be repeated too often.

Each source's documents are hashed into blocks, and the block order is reshuffled every epoch. A
source is sampled for as many full epochs as fit in its quota, then block by block and document by
document until the quota is met, to within half a document. Only that cutoff is joined back to the
documents, so their texts are never sorted.

A null source is treated as a regular source. Null or negative token counts are treated as zero;
such documents are sampled with their block, and a source with no tokens gets no weight and no rows.
Rows with the same source and key, including nulls, are included or excluded together. The result
does not depend on partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit, regexp_count, xxhash64

from heliovine.llm.rows import unpack_rows, pack_rows, text_or_empty
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import Sized, join_null_safe, lookup_join, sized
from heliovine.operators.ranking import over_clause, with_running_totals
from heliovine.sources.scratch import store

BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixingConfig:
    """Configuration for source mixing.

    ``token_budget`` defaults to the corpus size. ``entropy_bits`` is the target entropy of the
    weights; by default it is interpolated between the natural and uniform entropies by the fraction
    ``flattening``. Each source is capped at ``max_epochs`` times its own token count, and this cap
    takes precedence over the target entropy.
    """

    token_budget: int | None = None
    entropy_bits: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    block_documents: int = 256
    seed: int = 0


class Mixture(NamedTuple):
    """The mixed ``rows``, the chosen ``exponent``, and each source's ``weight`` and ``quota``."""

    rows: DataFrame
    exponent: float
    sources: DataFrame


def count_words(text: Column | str) -> Column:
    """Count words split on ASCII whitespace, as a proxy for the token count before encoding."""
    return regexp_count(text_or_empty(text), lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    source: Column,
    key: Column,
    tokens: Column,
    config: MixingConfig = MixingConfig(),
) -> Mixture:
    """Upsample and downsample documents so that each source gets its weighted share of the budget.

    ``key`` identifies a document. A row is emitted once per zero-based ``epoch`` that includes it.
    Sort by ``position``, which is between 0 and 1, to get the training order: blocks stay
    contiguous, and every source is spread across the whole run.
    """
    working_columns = {
        "source": source,
        "tokens": greatest(tokens.cast("long"), lit(0)),
        "ticket": xxhash64(lit(config.seed), key),
    }
    packed_df = pack_rows(documents, **working_columns)
    token_counts = store(packed_df.drop("row"))
    source_totals = store(
        aggregate_by(
            token_counts, ["source"], n_documents="count(*)", n_tokens="sum(tokens)"
        )
    )
    exponent, source_weights = _compute_source_weights(
        source_totals.filter("n_tokens > 0"), config
    )
    sampling_plan = sized(
        source_weights.selectExpr(
            "source",
            f"ceil(n_documents / {config.block_documents}) AS n_blocks",
            "quota DIV n_tokens AS last_epoch",
            "quota % n_tokens AS remainder",
        )
    )
    cutoffs = join_null_safe(
        sampling_plan.rows,
        _find_source_cutoffs(token_counts, sampling_plan, config.seed),
        ["source"],
        "left",
    )
    assigned_df = _assign_blocks(
        lookup_join(packed_df.drop("tokens"), cutoffs, ["source"]), config.seed
    )
    n_epochs = "last_epoch + if(struct(draw, ticket) <= stop, 1, 0)"
    sampled_df = with_columns(assigned_df, n_epochs=n_epochs).filter("n_epochs > 0")
    sampled_df = sampled_df.selectExpr(
        "*", "explode(sequence(0, int(n_epochs) - 1)) AS epoch"
    )
    epoch_progress = (
        f"epoch + {_block_shuffle_key('epoch', config.seed)} / {2.0**64}D + 0.5D"
    )
    total_epochs = f"last_epoch + coalesce(stop.draw / {2.0**64}D + 0.5D, 0)"
    position = expr(f"coalesce(try_divide({epoch_progress}, {total_epochs}), 0)")
    return Mixture(
        unpack_rows(sampled_df, "epoch", position=position), exponent, source_weights
    )


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, budget: int, config: MixingConfig
) -> float:
    """Return the mixing exponent, given that ``n_sources[i]`` sources have ``sizes[i]`` tokens."""
    if budget > config.max_epochs * (sizes @ n_sources):
        raise ValueError(
            f"{budget} tokens are more than {config.max_epochs} epochs of the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ n_sources

    target_entropy = config.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1) + config.flattening * (entropy(0) - entropy(1))
    return max(
        _bisect(lambda exponent: entropy(exponent) <= target_entropy),
        _bisect(
            lambda exponent: (
                budget * weights(exponent) <= config.max_epochs * sizes
            ).all()
        ),
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_weights(
    source_totals: DataFrame, config: MixingConfig
) -> tuple[float, DataFrame]:
    # Safe to collect: N tokens give fewer than sqrt(2 N) distinct sizes for any number of sources.
    histogram = source_totals.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    sizes, n_sources = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = (
        int(sizes @ n_sources) if config.token_budget is None else config.token_budget
    )
    exponent = choose_exponent(sizes, n_sources, budget, config) if len(sizes) else 1.0
    normaliser = float(sizes**exponent @ n_sources) or 1.0
    weighted_df = with_columns(
        source_totals, weight=f"pow(n_tokens, {exponent}D) / {normaliser}D"
    )
    return exponent, with_columns(
        weighted_df, quota=f"bigint(round(weight * {budget}L))"
    )


def _block_shuffle_key(epoch: str, seed: int) -> str:
    """Return the SQL expression for a block's pseudorandom sort key in an epoch, as a long."""
    return f"xxhash64({seed}L, source, block, bigint({epoch}))"


def _assign_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Append each document's ``block`` and the block's sort key in the last epoch (``draw``)."""
    return with_columns(
        with_columns(df, block="pmod(ticket, n_blocks)"),
        draw=_block_shuffle_key("last_epoch", seed),
    )


def _find_source_cutoffs(
    token_counts: DataFrame, sampling_plan: Sized, seed: int
) -> DataFrame:
    """Return the ``draw`` and ``ticket`` (key hash) of the last document sampled per source."""
    assigned_df = _assign_blocks(
        lookup_join(token_counts, sampling_plan, ["source"], unshuffled=True), seed
    )
    blocks = aggregate_by(
        assigned_df, ["source", "remainder", "draw"], tokens="sum(tokens)"
    )
    blocks = with_running_totals(store(blocks), ["source"], "draw", ["tokens"])
    blocks = with_columns(blocks, room="remainder - (tokens_so_far - tokens)")
    cutoff_blocks = blocks.filter("room > 0 AND room <= tokens").select(
        "source", "draw", "room"
    )

    candidates = lookup_join(assigned_df, cutoff_blocks, ["source", "draw"])
    candidates = aggregate_by(
        candidates, ["source", "draw", "room", "ticket"], tokens="sum(tokens)"
    )
    candidates = with_columns(
        candidates,
        middle=f"sum(tokens) {over_clause(['source'], ['ticket'])} - tokens / 2",
    )
    # A null ticket sorts first, so the cutoff excludes the whole block if no document fits.
    cutoff_expr = (
        "struct(min(draw) AS draw, max(if(middle <= room, ticket, NULL)) AS ticket)"
    )
    return aggregate_by(candidates, ["source"], stop=cutoff_expr)
