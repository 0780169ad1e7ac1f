"""Tests for SimHash grouping against a per-bit majority vote and brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from heliovine.llm import hamming_trie, queries
from heliovine.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    read_rows,
    min_ids_by_group,
)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    return brute_force_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= max_distance
    )


def signed(value):
    return value - (value >> 63 << 64)


def generate_fingerprint_clusters(n_clusters, cluster_size, n_variable_bits, max_flips):
    rng, values = random.Random(0), []
    for _ in range(n_clusters):
        centre = rng.getrandbits(64)
        variable_bits = [63, *rng.sample(range(63), n_variable_bits - 1)]
        for _ in range(cluster_size):
            flipped_bits = rng.sample(variable_bits, rng.randint(1, max_flips))
            values.append(centre ^ sum(1 << bit for bit in flipped_bits))
    return values


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_tries_yield_each_pair_within_distance_once(distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "MAX_FRONTIER", 64)
    distinct = list(set(generate_fingerprint_clusters(4, 80, 30, 5)))
    values = sorted(distinct[:100]) + sorted(distinct[100:])
    tries = hamming_trie.build_tries(np.array(values, np.uint64), np.array([0, 100]))
    pairs = hamming_trie.find_pairs_within_distance(
        tries, np.array([0, 0]), np.array([0, 1]), distance
    )
    actual = sorted(
        tuple(sorted(pair)) for left, right in pairs for pair in zip(left, right)
    )
    assert actual == [
        (left, right)
        for left in range(100)
        for right in range(left + 1, len(values))
        if (values[left] ^ values[right]).bit_count() <= distance
    ]


@pytest.mark.parametrize("max_subtrie_size", [20_000, 40])
def test_groups_are_exact_with_and_without_subtrie_splitting(spark, max_subtrie_size):
    values = (
        generate_fingerprint_clusters(1, 150, 22, 11)
        + generate_fingerprint_clusters(30, 8, 64, 5)
        + [0, 0, 2**64 - 1]
    )
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, values))), "id long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, max_subtrie_size=max_subtrie_size)
    assert to_multiset(groups_df, "id", "component_id") == Counter(
        enumerate(reference_components(values))
    )


def test_edge_case_documents_match_reference(either_way):
    rows = [*make_edge_case_documents(), (999, generate_text(9, 70_000))]
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        map(signed, fingerprints),
        min_ids_by_group(ids, reference_components(fingerprints)),
    )
    groups_df = find_near_duplicate_groups(make_df_with_extra_columns(either_way, rows))
    assert to_multiset(groups_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    groups = reference_components([plain_fingerprint(text) for _, text in rows])
    deduplicated_rows = drop_near_duplicates(
        make_df_with_extra_columns(spark, rows)
    ).collect()
    expected = set(zip(groups, min_ids_by_group([row[0] for row in rows], groups)))
    assert Counter(
        (groups[rows.index(row[:2])], row.doc_id) for row in deduplicated_rows
    ) == Counter(expected)
    assert_extra_columns_preserved(deduplicated_rows)


def test_simhash_duplicates_query_on_generated_corpus(spark, sample_dir):
    ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    values = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in values),
        min_ids_by_group(ids, reference_components(values)),
    )
    assert Counter(
        map(tuple, queries.simhash_duplicates(spark, sample_dir).collect())
    ) == Counter(expected)
