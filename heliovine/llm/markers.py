"""Learn the words and stems that indicate toxicity from labelled texts in any language.

A term is either a word stripped of surrounding punctuation or a short byte prefix (stem) that also
matches its other forms. A marker is a term that is far more frequent in toxic than non-toxic texts.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heliovine.llm.batches import run_start_mask, text_slices, iter_and_release_memory
from heliovine.llm.words import TokenizedWords, split_words
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.ranking import top_k

STEM_BYTES = (4, 5, 6, 7)
MAX_TERM_BYTES = 32

# A marker's minimum document frequency in toxic texts, and minimum lift over its non-toxic rate.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 20

# Markers are sent to every task, so cap them, keeping those that occur in the most toxic texts.
MAX_MARKERS = 1 << 16

SLICE_BYTES = 1 << 20
MARKER_FEATURES = ("has_marker", "has_several", "markers", "words")


class Markers(NamedTuple):
    """The marker ``terms`` and their leave-one-out variants for a toxic or non-toxic training text.

    Scoring a training text against terms selected without its own label avoids target leakage, so
    its features are representative of unseen texts.
    """

    terms: pa.Array
    without_toxic: pa.Array
    without_other: pa.Array


def learn_markers(examples: DataFrame) -> Markers:
    """Learn markers from materialised rows with non-null ``text`` and boolean ``toxic`` columns."""
    totals = aggregate_by(
        examples, [], toxic="count_if(toxic)", other="count_if(NOT toxic)"
    ).first()

    def marker_condition(n_toxic: str, n_other: str) -> str:
        has_min_lift = f"({n_toxic}) * {totals.other}L >= {MIN_LIFT} * ({n_other} + 1) * {totals.toxic}L"
        return f"{n_toxic} >= {MIN_TOXIC_TEXTS} AND {has_min_lift}"

    partial_counts = examples.mapInArrow(
        _count_terms, "term binary, n_toxic long, n_other long"
    )
    term_counts = aggregate_by(
        partial_counts, ["term"], n_toxic="sum(n_toxic)", n_other="sum(n_other)"
    )
    flagged_terms = term_counts.selectExpr(
        "term",
        "n_toxic",
        f"{marker_condition('n_toxic', 'n_other')} AS terms",
        f"{marker_condition('n_toxic - 1', 'n_other')} AS without_toxic",
        f"{marker_condition('n_toxic', 'greatest(n_other - 1, 0)')} AS without_other",
    )
    top_terms = top_k(
        flagged_terms.filter("without_other"), ["n_toxic DESC", "term"], MAX_MARKERS
    ).toArrow()
    terms = top_terms["term"]
    return Markers(
        *(terms.filter(top_terms[field]).combine_chunks() for field in Markers._fields)
    )


def marker_features(
    words: TokenizedWords, n_texts: int, markers: pa.Array
) -> np.ndarray:
    """Return one row of ``MARKER_FEATURES`` per text. The two counts are log1p-transformed."""
    matches = [
        pc.is_in(terms, markers).to_numpy(False)
        for terms in _extract_terms(words.distinct)
    ]
    n_hits = np.bincount(
        words.text[np.any(matches, axis=0)[words.index]], minlength=n_texts
    )
    n_words = np.bincount(words.text, minlength=n_texts)
    return np.column_stack(
        [n_hits > 0, n_hits > 1, np.log1p(n_hits), np.log1p(n_words)]
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return one array of terms per prefix length. A trailing space marks a whole word."""
    stripped = pc.ascii_trim(words.view(pa.string()), string.punctuation)
    terminated = pc.binary_join_element_wise(stripped, " ", "").view(pa.binary())
    return [
        pc.binary_slice(terminated, 0, length)
        for length in (*STEM_BYTES, MAX_TERM_BYTES)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_and_release_memory(batches):
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            words = split_words(batch["text"][row_slice])
            terms = pa.concat_arrays(_extract_terms(words.distinct)).dictionary_encode()
            word_term_ids = terms.indices.to_numpy().reshape(len(STEM_BYTES) + 1, -1)
            occurrences = np.sort(
                words.text << 32 | word_term_ids[:, words.index], axis=None
            )
            text_ids, term_ids = np.divmod(
                occurrences[run_start_mask(occurrences)], 1 << 32
            )
            is_toxic, n_terms = batch["toxic"][row_slice].to_numpy(False)[
                text_ids
            ], len(terms.dictionary)
            n_toxic, n_other = (
                np.bincount(term_ids[mask], minlength=n_terms)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                dict(term=terms.dictionary, n_toxic=n_toxic, n_other=n_other)
            )
