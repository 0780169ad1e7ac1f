"""Test embedding deduplication against brute-force cosine similarity in double precision."""

import math
from collections import Counter

import numpy as np
import pytest

from heliovine.llm import queries
from heliovine.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    brute_force_components,
    read_rows,
    min_ids_by_group,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(vector):
    if (
        not vector
        or not any(vector)
        or any(x is None or not math.isfinite(x) for x in vector)
    ):
        return np.empty(0)
    return np.array(vector) / math.hypot(*vector)


def reference_dedup(rows):
    def are_near_duplicates(a, b):
        return len(a) == len(b) and a @ b >= 0.9

    ids = [row[0] for row in rows]
    unit_vectors = [unit(row[1]) for row in rows]
    n_links = [
        sum(are_near_duplicates(a, b) for b in unit_vectors if b is not a)
        for a in unit_vectors
    ]
    component_ids = min_ids_by_group(
        ids, brute_force_components(unit_vectors, are_near_duplicates)
    )
    return Counter((i, n, c, i == c) for i, n, c in zip(ids, n_links, component_ids))


def generate_near_threshold_vectors(n_vectors, n_dimensions):
    rng = np.random.default_rng(0)
    centres = rng.standard_t(3, (6, n_dimensions))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    noise = rng.normal(0, 0.335 / math.sqrt(n_dimensions), (n_vectors, n_dimensions))
    return (centres[np.arange(n_vectors) % 6] + noise) * 10 ** rng.uniform(
        -3, 3, (n_vectors, 1)
    )


@pytest.mark.parametrize("n_dimensions", [3, 64, 1500])
@pytest.mark.parametrize("n_blocks", [1, 2])
def test_candidate_pairs_have_full_recall_and_exclude_dissimilar_pairs(
    n_dimensions, n_blocks
):
    vectors = generate_near_threshold_vectors(700, n_dimensions)
    block_ids = np.arange(700) * n_blocks // 700
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1) * (
        (block_ids[:, None] != block_ids) | (n_blocks == 1)
    )
    quantised = quantise(vectors.ravel(), np.full(700, n_dimensions))
    is_candidate = np.zeros(cosines.shape, bool)
    for pairs in find_candidate_pairs(
        quantised, block_ids == 0, block_ids == n_blocks - 1, 0.9
    ):
        is_candidate[pairs] = True
    assert quantised.codes.dtype == np.int8 and (cosines >= 0.9).any()
    assert is_candidate[cosines >= 0.9].all() and not is_candidate[cosines < 0.75].any()


def test_edge_case_vectors_match_reference_across_many_blocks(either_way):
    vectors = generate_near_threshold_vectors(120, 16).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    extreme_vectors = [
        [1e300, 1e300],
        [1e-310, 1e-310],
        [1.0, 1.0],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [2.0],
    ]
    rows = list(
        enumerate(
            [*vectors, *[vectors[0]] * 60, *invalid_vectors * 2, *extreme_vectors], -5
        )
    )
    rows += [rows[1], (None, vectors[2]), (None, None), (3, [1.0, -9.0])]
    embeddings_df = make_df_with_extra_columns(
        either_way, rows, "vec_id long, embedding array<double>"
    )
    result = find_near_duplicate_vectors(embeddings_df, block_size=25).collect()
    assert to_multiset(result, *RESULT_COLUMNS) == reference_dedup(rows)
    assert_extra_columns_preserved(result)


def test_query_matches_reference_on_sample_embeddings(spark, sample_dir):
    expected = reference_dedup(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert (
        to_multiset(queries.embedding_duplicates(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )
