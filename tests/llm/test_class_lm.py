"""Test the class-based language model: exact counts, normalized probabilities and held-out gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from heliovine.llm import queries
from heliovine.llm.class_lm import (
    MAX_LEXICON_WORD_BYTES,
    MIN_OWN_UNIT_COUNT,
    fit_language_model,
)
from heliovine.llm.exchange import Clustering, exchange_gains
from tests.llm.corpora import (
    make_df_with_extra_columns,
    make_edge_case_documents,
    generate_text,
    read_rows,
)

END = b" "


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


def reference_base_score(text, counts):
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), counts.total(), score


def make_clustering(sequence, classes, n_classes):
    transitions = np.zeros((n_classes, n_classes), np.int64)
    np.add.at(transitions, (classes[sequence[:-1]], classes[sequence[1:]]), 1)
    return Clustering(classes, transitions)


def own_units(model):
    return {
        row.word: row.unit
        for row in model.word_counts.filter("unit IS NOT NULL").collect()
    }


def test_exchange_gains_equal_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    sequence = np.r_[0, rng.integers(9, size=400), 0]
    classes = rng.integers(4, size=9)
    bigrams = make_clustering(sequence, np.arange(9), 9).transitions
    self_loops = np.diag(bigrams)
    membership = np.eye(5)[classes]
    off_diagonal = bigrams - np.diag(self_loops)
    current = make_clustering(sequence, classes, 5)
    neighbour_counts = (
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        self_loops,
    )
    gains = exchange_gains(current.transitions, classes, *neighbour_counts)
    for unit, target in np.ndindex(9, 5):
        reassigned = make_clustering(
            sequence, np.where(np.arange(9) == unit, target, classes), 5
        )
        delta = reassigned.log_likelihood - current.log_likelihood
        assert gains[unit, target] - gains[unit, classes[unit]] == pytest.approx(
            delta, abs=1e-8
        )


def test_exchange_clustering_separates_parts_of_speech(spark):
    rng = random.Random(0)
    words_by_role = [
        [f"{role}{i}" for i in range(12)] for role in ("who", "does", "what")
    ]
    rows = [
        (i, " ".join(rng.choice(words) for words in words_by_role * 3))
        for i in range(400)
    ]
    model = fit_language_model(make_df_with_extra_columns(spark, rows), n_classes=6)
    units_by_role = [
        model.lexicon.look_up(pa.array(words, pa.binary()))[0]
        for words in words_by_role
    ]
    classes_by_role = [set(model.clustering.classes[units]) for units in units_by_role]
    assert sum(map(len, classes_by_role)) == len(set().union(*classes_by_role))


def test_frequent_words_get_distinct_units_regardless_of_vocab_size_or_word_length(
    spark,
):
    words = [*(f"w{i}" for i in range(70_000)), "x" * (MAX_LEXICON_WORD_BYTES + 1)]
    rows = [(i, " ".join(words) + " rare" * (i > 0)) for i in range(MIN_OWN_UNIT_COUNT)]
    model = fit_language_model(
        make_df_with_extra_columns(spark, rows), "text", 5, 1, carried_words=66_000
    )
    assert len(model.clustering.classes) > len(words)
    unit_by_word = own_units(model)
    assert set(unit_by_word) == {word.encode() for word in words} and len(
        set(unit_by_word.values())
    ) == len(words)

    unit_by_word |= {END: 0, b"rare": model.lexicon.look_up(pa.array([b"rare"]))[0][0]}
    sequence = np.array(
        [0, *(unit_by_word[token] for _, text in rows for token in tokenize(text))]
    )
    expected = make_clustering(sequence, model.clustering.classes, 6)
    assert (expected.transitions == model.clustering.transitions).all()


def test_model_is_independent_of_lexicon_size(spread_out):
    documents_df = make_df_with_extra_columns(
        spread_out, [(i, generate_text(i, 80)) for i in range(200)]
    )
    small_lexicon_model, large_lexicon_model = (
        fit_language_model(documents_df, "text", 5, 2, n) for n in (3, 10_000)
    )
    assert (
        small_lexicon_model.clustering.classes == large_lexicon_model.clustering.classes
    ).all()
    scores = [
        sorted(model.score(documents_df).collect())
        for model in (small_lexicon_model, large_lexicon_model)
    ]
    np.testing.assert_allclose(*scores, rtol=1e-9)


@pytest.mark.parametrize("carried_words", [3, 10_000])
def test_scores_match_reference_for_small_and_large_lexicons(spark, carried_words):
    train_rows = make_edge_case_documents()[::2]
    rows = [
        *make_edge_case_documents(),
        (1000, f"unheard {generate_text(7, 9)} unheard"),
    ]
    model = fit_language_model(
        make_df_with_extra_columns(spark, train_rows), "text", 5, 2, carried_words
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    words = list({token for _, text in rows for token in tokenize(text)})
    unit_by_word = dict(zip(words, model.lexicon.look_up(pa.array(words))[0])) | {
        END: 0
    }
    unit_by_word |= own_units(model)
    sequence = np.array(
        [
            0,
            *(
                unit_by_word[token]
                for _, text in train_rows
                for token in tokenize(text)
            ),
        ]
    )
    classes, transitions = make_clustering(sequence, model.clustering.classes, 6)
    assert (transitions == model.clustering.transitions).all()

    class_totals = transitions.sum(axis=0) + np.bincount(classes, model.unseen_weights)
    transition_probs = transitions + 6 * class_totals / class_totals.sum()
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)

    def reference_score(text):
        total, prev_class = 0, 0
        for token in tokenize(text):
            token_class = classes[unit_by_word[token]]
            weight = (
                counts[token] + (token == END)
                or model.unseen_weights[unit_by_word[token]]
            )
            total = total + math.log10(
                transition_probs[prev_class, token_class]
                * weight
                / class_totals[token_class]
            )
            prev_class = token_class
        return total

    expected = [
        (i or 0, *reference_base_score(text, counts), reference_score(text))
        for i, text in rows
    ]
    actual = [
        (row.doc_id or 0, *row[1:6])
        for row in model.score(make_df_with_extra_columns(spark, rows)).collect()
    ]
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    model = fit_language_model(make_df_with_extra_columns(spark, []))
    for row in model.score(
        make_df_with_extra_columns(spark, [(1, "two words"), (2, None)])
    ).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (
            0,
            0,
            0,
        ) and -20 < row.score < 0


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokenize(texts[i])
    )
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    expected = [
        (i, i in held_out_ids, *reference_base_score(texts[i], counts))
        for i in sorted(texts)
    ]
    np.testing.assert_allclose([row[:6] for row in rows], expected, rtol=1e-9)
    gain = sum(row.score - row.base_score for row in rows if row.held_out)
    assert gain / sum(row.n_tokens for row in rows if row.held_out) > 0.1
