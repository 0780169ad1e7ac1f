"""Test temperature-based source mixing: exponent selection, token quotas and output order."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from heliovine.llm.mixing import MixingConfig, choose_exponent, count_words, mix_sources
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    make_edge_case_documents,
)

SIZES = np.array([100.0, 1000.0, 20_000.0])
N_SOURCES = np.array([3.0, 2.0, 1.0])


def compute_weights(budget, **config_kwargs):
    exponent = choose_exponent(SIZES, N_SOURCES, budget, MixingConfig(**config_kwargs))
    weights = np.repeat(SIZES, N_SOURCES.astype(int)) ** exponent
    return weights / weights.sum()


def run_mix_sources(session, rows, config):
    documents_df = make_df_with_extra_columns(
        session, rows, "doc_id long, source string, tokens int"
    )
    return mix_sources(
        documents_df, col("source"), col("doc_id"), col("tokens"), config
    )


def test_exponent_achieves_target_entropy():
    weights = compute_weights(1000, entropy_bits=2.0)
    assert -weights @ np.log2(weights) == pytest.approx(2.0)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert 20_000 * compute_weights(20_000, entropy_bits=2.5, max_epochs=3)[
        0
    ] == pytest.approx(300)


def test_unreachable_entropy_is_clamped_and_infeasible_budget_raises():
    assert compute_weights(100, entropy_bits=9.0) == pytest.approx([1 / 6] * 6)
    assert compute_weights(100, entropy_bits=0.0)[-1] == pytest.approx(20_000 / 22_300)
    with pytest.raises(ValueError):
        compute_weights(100_000)


def test_source_quotas_are_distributed_evenly_across_documents_and_positions(
    spark, spread_out
):
    rng = random.Random(0)
    source_sizes = {"web": 4000, "books": 700, None: 300, "notes": 60}
    source_names = [name for name, size in source_sizes.items() for _ in range(size)]
    rows = [(i, name, rng.randint(0, 100)) for i, name in enumerate(source_names)]
    config = MixingConfig(token_budget=200_000, block_documents=8)
    mixture = run_mix_sources(
        spark, [*rows, (-1, "blank", None), (-2, "blank", -5)], config
    )
    mixed_rows = mixture.rows.collect()
    quotas = dict(mixture.sources.select("source", "quota").collect())

    assert 0 < mixture.exponent < 1 and sum(quotas.values()) == pytest.approx(
        200_000, abs=2
    )
    assert {row.source for row in mixed_rows} == set(quotas) == set(source_sizes)
    assert max(to_multiset(mixed_rows, "doc_id", "epoch").values()) == 1
    for name in source_sizes:
        source_rows = [row for row in mixed_rows if row.source == name]
        sample_counts = Counter(row.doc_id for row in source_rows)
        sample_counts = [sample_counts[i] for i, source, _ in rows if source == name]
        assert abs(sum(row.tokens for row in source_rows) - quotas[name]) <= 50
        assert max(sample_counts) - min(sample_counts) <= 1 and max(sample_counts) <= 4
        assert all(0 <= row.position <= 1 for row in source_rows)
        assert np.median([row.position for row in source_rows]) == pytest.approx(
            0.5, abs=0.15
        )

    expected_positions = to_multiset(mixed_rows, "doc_id", "position")
    assert (
        to_multiset(
            run_mix_sources(spread_out, rows[::-1], config).rows, "doc_id", "position"
        )
        == expected_positions
    )


def test_proportional_weights_sample_each_edge_case_row_once_per_epoch(spark):
    documents_df = make_df_with_extra_columns(
        spark, make_edge_case_documents()
    ).withColumn("Epoch", lit("replaced"))
    n_words = sum(
        len((text or "").encode().split()) for _, text in make_edge_case_documents()
    )
    config = MixingConfig(token_budget=2 * n_words, flattening=0)
    mixture = mix_sources(
        documents_df, col("doc_id") % 2, col("doc_id"), count_words("text"), config
    )
    rows = mixture.rows.collect()
    expected = Counter(
        (*row, epoch) for row in make_edge_case_documents() for epoch in (0, 1)
    )
    assert to_multiset(rows, "doc_id", "text", "epoch") == expected
    assert_extra_columns_preserved(rows)
