"""Tests for SpotSigs against a pure-Python reference and brute-force pairwise comparison."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, size

from heliovine.llm.spot_signatures import (
    MAX_WORDS_PER_SPOT,
    SpotSignatureConfig,
    is_similar,
    length_partition,
    jaccard_similarity,
    near_duplicate_groups,
    spot_signatures,
)
from heliovine.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import recorded_plans, count_shuffles_with_column
from tests.llm.corpora import (
    to_multiset,
    edited,
    make_df_with_extra_columns,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    min_ids_by_group,
)


def reference_signatures(text, config=SpotSignatureConfig()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    chain = slice(
        config.distance - 1, config.distance * config.chain_length, config.distance
    )
    next_words = ()
    for word in reversed(words):
        if word not in config.anchors:
            next_words = (word, *next_words[: chain.stop])
        elif next_words:
            signatures.add((word, *next_words[chain]))
    fallback_shingles = {
        (w, *words[i + 1 : i + 1 + chain.stop][chain]) for i, w in enumerate(words)
    }
    is_sparse = len(words) > MAX_WORDS_PER_SPOT * len(signatures)
    return (fallback_shingles if is_sparse else signatures) or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the", "of"), chain_length=3, distance=2),
    ],
)
def test_jaccard_similarity_matches_reference(spark, spots):
    texts = [text for _, text in make_edge_case_documents()] + [
        "The OF the",
        "the of, the!",
    ]
    pairs_df = make_df_with_extra_columns(
        spark, list(zip(texts, texts[1:])), "one string, other string"
    )
    signatures_df = pairs_df.select(
        *(spot_signatures(name, spots).alias(name) for name in ("one", "other"))
    )
    result_df = signatures_df.select(
        size("one"), jaccard_similarity("one", "other"), is_similar("one", "other")
    )
    signature_sets = [reference_signatures(text, spots) for text in texts]
    expected = [
        (len(a), jaccard(a, b), jaccard(a, b) >= 0.8)
        for a, b in zip(signature_sets, signature_sets[1:])
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_navigation_boilerplate_does_not_change_signatures(spark):
    article = generate_text(1, 80)
    page = f"Home | Shop | Contact\n{article}"
    signatures_match = spot_signatures(lit(page)) == spot_signatures(lit(article))
    assert spark.range(1).select(signatures_match).first()[0]


@pytest.mark.parametrize("repeats", [1, 15])
def test_sparse_signatures_do_not_cause_false_matches(spark, repeats):
    # Synthetic data: two lists of links that share only their footer.
    footer = " the shop cart login help" * repeats
    texts = [
        " ".join(f"{category}{i}" for i in range(120)) + footer
        for category in ("shoe", "wine")
    ]
    signature_cols = [spot_signatures(lit(text)) for text in texts]
    assert spark.range(1).select(jaccard_similarity(*signature_cols)).first()[0] < 0.1


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_lengths_are_at_most_one_partition_apart(spark, threshold):
    max_length = floor(col("id") / threshold + 1e-9)
    partition_gap = length_partition(max_length, threshold) - length_partition(
        col("id"), threshold
    )
    assert spark.range(1, 5000).select(F.max(partition_gap)).first()[0] <= 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force_comparison(spark, spread_out, threshold):
    rows = make_edge_case_documents()
    rows += [
        (1000 + i, edited(generate_text(50 + i % 5, 50 + i % 23), i, i % 7))
        for i in range(200)
    ]
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1]) for row in rows]
    groups = brute_force_components(
        signature_sets, lambda left, right: jaccard(left, right) >= threshold
    )
    documents_df = make_df_with_extra_columns(
        spark if threshold == 0.5 else spread_out, rows
    )
    groups_df = near_duplicate_groups(documents_df, min_likeness=threshold)
    expected = zip(ids, map(len, signature_sets), min_ids_by_group(ids, groups))
    assert to_multiset(groups_df, "doc_id", "n_signatures", "component_id") == Counter(
        expected
    )


def test_signatures_without_candidates_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 20_000)
    texts = [" ".join(f"the w{i}x{j}" for j in range(60)) for i in range(200)]
    rows = list(enumerate([*texts, texts[3], f"{texts[5]} more"]))
    with recorded_plans(session) as plans:
        groups_df = near_duplicate_groups(make_df_with_extra_columns(session, rows))
    assert [
        count_shuffles_with_column(name, plans)
        for name in ("signatures", "of_a", "of_b")
    ] == [0, 0, 0]
    assert to_multiset(groups_df, "doc_id", "component_id") == Counter(
        enumerate([*range(200), 3, 5])
    )
