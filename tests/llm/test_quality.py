"""Test quality scoring: held-out accuracy and the effect of host and path priors."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from heliovine.llm.quality import (
    QualityClassifier,
    filter_quality,
    fit_classifier,
    score_quality,
    parse_host_and_path,
)
from heliovine.llm.tables import read_corpus_table
from heliovine.llm.text_features import FEATURES, text_features
from heliovine.llm.words import split_words
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    to_multiset,
    make_df_with_extra_columns,
    make_edge_case_documents,
    generate_text,
)

# Lowercase text scores high, uppercase text scores low, and an even mix is neutral.
CAPITALS_CLASSIFIER = QualityClassifier(
    tuple(-16.0 * (name == "capitals") for name in FEATURES), 8.0, 0.0
)
GOOD, DOUBTFUL, BAD = "fine", "SOso", "JUNK"


def score_pages(spark, rows):
    pages_df = make_df_with_extra_columns(spark, rows, "url string, text string")
    return score_quality(
        pages_df, CAPITALS_CLASSIFIER, *parse_host_and_path("url")
    ).collect()


def test_features_are_computed_per_text():
    texts = pa.array(["go", "Go go 42!\nGo go 42!", " \n", "42!"])
    features = text_features(texts, split_words(texts))
    char_ratios = dict(
        capitals=2 / 19, digits=4 / 19, exclamations=2 / 19, line_breaks=1 / 19
    )
    repetition_ratios = dict(
        stuttered_words=2 / 6, repeated_word_pairs=2 / 6, repeated_lines=9 / 19
    )
    length_features = dict(word_length=math.log1p(19 / 6), brevity=6**-0.5)
    expected = (
        dict.fromkeys(FEATURES, 0) | char_ratios | repetition_ratios | length_features
    )
    assert dict(zip(FEATURES, features[1])) == pytest.approx(expected)
    assert (
        np.isnan(features[2]).all()
        and features[3][FEATURES.index("stuttered_words")] == 0
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    classifier = fit_classifier(
        documents_df, labels_df.filter("doc_id % 3 > 0"), toxic_column=None
    )
    scored_df = score_quality(documents_df, classifier, col("source"), col("lang"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").join(
        scored_df.select("doc_id", "keep"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_drops_toxic_and_keeps_non_toxic_held_out_documents(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    documents_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    classifier = fit_classifier(documents_df, labels_df.filter("doc_id % 3 > 0"))
    scored_df = score_quality(documents_df, classifier, col("source"), col("lang"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").join(
        scored_df.select("doc_id", "keep"), "doc_id"
    )
    keep_rates_df = held_out_df.groupBy("quality", "toxic").agg(
        avg(col("keep").cast("int"))
    )
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in keep_rates_df.collect()
    }
    assert (
        keep_rates[1, 0] >= 0.98 and keep_rates[1, 1] <= 0.1 and keep_rates[0, 0] <= 0.1
    )


def test_toxicity_generalizes_to_word_variants_without_overfitting_duplicates(spark):
    # The toxic terms are made up for this test.
    def make_toxic_text(seed, suffix):
        return f"{generate_text(seed, 30)} Grobnak{suffix}! {generate_text(-seed, 30)} grobnak{suffix},"

    duplicated_text = f"{make_toxic_text(1, 's')} quince quince quince"
    toxic_texts = [
        make_toxic_text(seed, "aeiou"[seed % 5]) for seed in range(2, 40)
    ] + [duplicated_text] * 30
    texts = [
        *toxic_texts,
        *(generate_text(seed, 60) for seed in range(100, 400)),
        None,
        " ",
        "\u00e9" * 99,
    ]
    labels = [(i, 1, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, None, 7)
    ]
    classifier = fit_classifier(
        make_df_with_extra_columns(spark, list(enumerate(texts))),
        make_df_with_extra_columns(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
    )
    non_toxic_rows = [
        *make_edge_case_documents(),
        (1001, f"{generate_text(500, 60)} quince quince quince"),
    ]
    unseen_df = make_df_with_extra_columns(
        spark, [*non_toxic_rows, (1002, make_toxic_text(501, "ish"))]
    ).withColumn("toxicity", lit(9))
    filtered_rows = filter_quality(
        unseen_df, classifier, lit("host"), lit("path")
    ).collect()
    assert to_multiset(filtered_rows, "doc_id", "text") == Counter(
        r for r in non_toxic_rows if (r[1] or "").strip()
    )
    assert {row.toxicity for row in filtered_rows} == {9}


def test_borderline_text_uses_path_prior_with_host_prior_fallback(either_way):
    rows = [(f"http://www.good.example/{i % 6}/page", GOOD) for i in range(120)]
    rows += [(f"http://spam.example/{i % 6}/page", BAD) for i in range(120)]
    rows += [("http://good.example/forum/page", BAD)] * 30
    expected_keep = {
        ("http://good.example/new/probe", DOUBTFUL): True,
        ("http://good.example/forum/probe", DOUBTFUL): False,
        ("http://spam.example/new/probe", DOUBTFUL): False,
        ("http://spam.example/1/probe", GOOD): True,
        ("http://good.example/1/probe", BAD): False,
    }
    scored_rows = score_pages(
        either_way, [*rows, *expected_keep, ("not a url", DOUBTFUL)]
    )
    assert {
        row[:2]: row.keep for row in scored_rows if row.url.endswith("probe")
    } == expected_keep
    (invalid_url_row,) = [row for row in scored_rows if row.url == "not a url"]
    assert invalid_url_row.quality == pytest.approx(
        np.mean([row.text_quality for row in scored_rows])
    )


def test_shrinkage_priors_have_lower_error_than_unpooled_and_pooled_estimates(spark):
    rng = random.Random(0)
    true_rates = {f"http://h{i}.example/a/": rng.betavariate(6, 3) for i in range(300)}
    rows = [
        (url, GOOD if rng.random() < true_rates[url] else BAD)
        for url in true_rates
        for _ in range(9)
    ]
    scored_rows = score_pages(spark, rows)
    n_good = Counter(url for url, text in rows if text == GOOD)

    def mean_squared_error(estimator):
        return np.mean(
            [(estimator(row) - true_rates[row.url]) ** 2 for row in scored_rows]
        )

    unpooled_mse = mean_squared_error(lambda row: n_good[row.url] / 9)
    pooled_mse = mean_squared_error(lambda row: 2 / 3)
    assert mean_squared_error(lambda row: row.path_prior) < 0.7 * min(
        unpooled_mse, pooled_mse
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (8, None), (None, 0), (15, 7), (10**6, 0)]]
)
def test_keeps_all_non_blank_texts_when_a_label_class_is_missing(spark, labels):
    documents_df = make_df_with_extra_columns(
        spark, make_edge_case_documents()
    ).withColumn("quality", lit("mine"))
    classifier = fit_classifier(
        documents_df,
        make_df_with_extra_columns(spark, labels, "doc_id long, quality int"),
    )
    filtered_rows = filter_quality(
        documents_df, classifier, col("doc_id") % 2, lit(None)
    ).collect()
    assert to_multiset(filtered_rows, "doc_id", "text") == Counter(
        r for r in make_edge_case_documents() if (r[1] or "").strip()
    )
    assert {row.quality for row in filtered_rows} == {"mine"}
    assert_extra_columns_preserved(filtered_rows)
