"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, A to Z are lower-cased, and one end token is appended. Every
training word is counted exactly and assigned a class by exchange clustering, which operates on
units. A frequent word is its own unit. A rare word, whose few contexts would only fit noise, shares
a unit with the other words in its suffix bucket. Each suffix bucket also represents its unseen
words, whose weight is the number of its words seen once, plus one. Transitions are smoothed toward
the class frequencies. Every text therefore has a finite score, and next-token probabilities sum to
one.

The word counts are a DataFrame of any size. The most frequent words are shipped to tasks as an
in-memory lexicon. Out-of-vocabulary (OOV) words, meaning those not in the lexicon, are looked up by
a join, which therefore has no hot keys. A task first assigns an OOV word to its suffix unit. If the
join shows that the word has its own unit, the adjacent bigrams are corrected, so the model and its
scores do not depend on the lexicon size.

A null text is treated as empty, and an empty text consists of just the end token. Every row is
counted and scored, including duplicates. A model fitted on empty input has no known tokens but can
still score texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from heliovine.llm.batches import (
    get_binary_buffers,
    list_array,
    list_lengths,
    lengths_to_offsets,
    list_parent_indices,
    run_start_mask,
    text_slices,
    iter_and_release_memory,
)
from heliovine.llm.exchange import (
    BIGRAMS_SCHEMA,
    Clustering,
    cluster,
    count_bigrams,
    replace_bigrams,
)
from heliovine.llm.rows import text_or_empty
from heliovine.llm.words import TokenizedWords, split_words
from heliovine.operators.columns import aliased_exprs
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.ranking import with_row_number, top_k
from heliovine.sources.scratch import store

N_CLASSES = 64
EXCHANGE_STEPS = 10
MIN_OWN_UNIT_COUNT = 30

# Size limits for the lexicon shipped to tasks: word count and bytes per word.
MAX_LEXICON_WORDS = 1 << 18
MAX_LEXICON_WORD_BYTES = 48

SUFFIX_BYTES = 3
N_SUFFIX_BUCKETS = 2039
SLICE_BYTES = 8 << 20

# Unit id layout: the end token, then the suffix buckets, then the words with their own unit.
FIRST_WORD_UNIT = 1 + N_SUFFIX_BUCKETS

# An OOV word in a text, with the provisional units assigned to it and its neighbours.
OOV_SCHEMA = "word: binary, position: int, before: int, ending: int, after: int"

# Collects the OOV words that have their own unit, ordered by position in the text.
OWN_UNITS_AGG = """sort_array(
    collect_list(struct(position, before, ending, after, unit)) FILTER (WHERE unit IS NOT NULL)
)"""

Batches = Iterator[pa.RecordBatch]


class Lexicon(NamedTuple):
    """The most frequent words, by descending count. The first ``n_alone`` have their own unit."""

    words: pa.Array
    counts: np.ndarray
    n_alone: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. An OOV word gets its suffix unit and a count of 0."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        units = np.where(
            rank < self.n_alone, FIRST_WORD_UNIT + rank, _suffix_units(words)
        )
        return units, np.append(self.counts, 0)[rank]


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted class-based bigram model.

    ``word_counts`` has the columns ``word`` (UTF-8 bytes), ``n`` (its count) and ``unit``, which is
    null if the word uses its suffix unit.
    """

    word_counts: DataFrame
    lexicon: Lexicon
    clustering: Clustering
    unseen_weights: np.ndarray
    n_distinct_words: int

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each document's id, ``score`` (a log10 probability) and ``perplexity``.

        Also returns ``n_tokens``, ``n_known`` (those seen in training), ``train_tokens`` (the
        training token count) and ``base_score``, an add-one smoothed unigram baseline.
        """
        transitions = self.clustering.transitions
        n_texts = int(transitions[0].sum())
        n_tokens = int(transitions.sum())
        texts = documents.select(
            col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        scorer = _Scorer(
            self.lexicon,
            self.clustering.classes,
            self._step_scores(),
            self.unseen_weights[: FIRST_WORD_UNIT + self.lexicon.n_alone],
            n_texts,
        )
        schema = f"id {texts.schema['id'].dataType.simpleString()}, {_Scorer.SCHEMA}"
        partial_scores = texts.mapInArrow(scorer.score_batches, schema)
        partial_scores = store(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )

        oov_matches = partial_scores.selectExpr("row", "inline(others)").join(
            self.word_counts, "word"
        )
        corrections = aggregate_by(
            oov_matches,
            ["row"],
            more_known="count(*)",
            more_base="sum(log10(n + 1))",
            more_score="sum(log10(n / unseen_weight))",
            own_units=OWN_UNITS_AGG,
        )
        corrections = corrections.mapInArrow(
            partial(_correct_scores, scorer.classes, scorer.step_scores),
            "row long, more_known long, more_base double, more_score double",
        )
        base_denominator = n_tokens + self.n_distinct_words + (n_texts > 0) + 1
        score_expr = "score + coalesce(more_score, 0)"
        output_exprs = aliased_exprs(
            n_known="n_known + coalesce(more_known, 0)",
            train_tokens=f"{n_tokens}L",
            base_score=f"base + coalesce(more_base, 0) - n_tokens * log10({base_denominator}L)",
            score=score_expr,
            perplexity=f"pow(10, -({score_expr}) / n_tokens)",
        )
        joined = partial_scores.join(corrections, "row", "left")
        return joined.selectExpr(f"id AS `{id_column}`", "n_tokens", *output_exprs)

    def _step_scores(self) -> np.ndarray:
        """Return log10(transition probability / next class mass), by previous and next class.

        Adding log10 of a token's count, or of its unseen-word weight, gives the token's score.
        """
        classes, transitions = self.clustering
        n_classes = len(transitions)
        masses = transitions.sum(axis=0) + np.bincount(
            classes, self.unseen_weights, n_classes
        )
        per_mass = transitions / np.maximum(masses, 1) + n_classes / masses.sum()
        return np.log10(per_mass / (transitions.sum(axis=1, keepdims=True) + n_classes))


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    n_classes: int = N_CLASSES,
    exchange_steps: int = EXCHANGE_STEPS,
    carried_words: int = MAX_LEXICON_WORDS,
) -> ClassLanguageModel:
    """Fit word counts, classes and transitions on all the texts.

    Takes two passes over the texts, plus a third if some frequent words are not in the lexicon.
    """
    texts = documents.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, ending long, n long")
    counts = store(
        aggregate_by(partial_counts, ["word"], ending="min(ending)", n="sum(n)")
    )

    short_words = counts.filter(f"length(word) <= {MAX_LEXICON_WORD_BYTES}").select(
        "word", "n"
    )
    top_words = top_k(short_words, ["n DESC", "word"], carried_words).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    frequencies = top_words["n"].to_numpy()
    n_own_units = int((frequencies >= MIN_OWN_UNIT_COUNT).sum())
    lexicon = Lexicon(top_words["word"].combine_chunks(), frequencies, n_own_units)

    # Sort lexicon words first and in lexicon order, so the table and lexicon agree on unit ids.
    is_frequent = f"n >= {MIN_OWN_UNIT_COUNT}"
    order = [f"length(word) > {MAX_LEXICON_WORD_BYTES}", "n DESC", "word"]
    words = counts.select("word", "n")
    frequent = with_row_number(
        words.filter(is_frequent), "unit", order, FIRST_WORD_UNIT
    )
    words = frequent.unionByName(
        words.filter(f"NOT {is_frequent}"), allowMissingColumns=True
    )

    suffix_stats = aggregate_by(
        counts,
        ["ending"],
        n_words="count(*)",
        n_once="count_if(n = 1)",
        n_frequent=f"count_if({is_frequent})",
    ).collect()
    n_units = FIRST_WORD_UNIT + sum(row.n_frequent for row in suffix_stats)
    unseen_weights = np.zeros(n_units, np.int64)
    unseen_weights[:FIRST_WORD_UNIT] = 1
    for row in suffix_stats:
        unseen_weights[row.ending] += row.n_once

    bigrams = texts.mapInArrow(
        partial(_count_bigrams, lexicon, n_units), BIGRAMS_SCHEMA
    )
    if n_units > FIRST_WORD_UNIT + n_own_units:
        bigrams = bigrams.union(_bigram_corrections(texts, words, lexicon, n_units))
    return ClassLanguageModel(
        words,
        lexicon,
        cluster(bigrams, n_units, n_classes, exchange_steps),
        unseen_weights,
        sum(row.n_words for row in suffix_stats),
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores texts treating OOV words as unseen, and lists those words for later correction."""

    SCHEMA = f"""n_tokens long, n_known long, base double, score double,
        others array<struct<{OOV_SCHEMA}, unseen_weight: long>>"""

    lexicon: Lexicon
    classes: np.ndarray
    step_scores: np.ndarray
    unseen_weights: np.ndarray
    n_training_texts: int

    def score_batches(self, batches: Batches) -> Batches:
        """Map batches of ``id`` and ``text`` to batches of ``id`` and the ``SCHEMA`` columns."""
        for rows, words in _tokenize_batches(batches):
            yield pa.record_batch({"id": rows["id"], **self._score(words, len(rows))})

    def _score(self, words: TokenizedWords, n_texts: int) -> dict:
        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text, word_values[words.index], n_texts)

        units, counts = self.lexicon.look_up(words.distinct)
        weights = np.where(counts > 0, counts, self.unseen_weights[units])
        n_tokens = np.bincount(words.text, minlength=n_texts) + 1
        sequence = _build_unit_sequence(words, units, n_texts)
        classes = self.classes[sequence]
        transition_scores = self.step_scores[classes[:-1], classes[1:]]
        end_token_score = np.log10(self.n_training_texts + 1)

        oov_lists = _build_oov_lists(
            words, counts, sequence, n_texts, unseen_weight=weights
        )
        emissions = sum_per_text(np.log10(weights)) + end_token_score
        return {
            "n_tokens": n_tokens,
            "n_known": n_tokens
            - list_lengths(oov_lists)
            - (self.n_training_texts == 0),
            "base": sum_per_text(np.log10(counts + 1)) + end_token_score,
            "score": np.add.reduceat(
                transition_scores, lengths_to_offsets(n_tokens)[:-1]
            )
            + emissions,
            "others": oov_lists,
        }


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, TokenizedWords]]:
    for batch in iter_and_release_memory(batches):
        for chunk in text_slices(batch["text"], SLICE_BYTES):
            yield batch[chunk], split_words(batch["text"][chunk])


def _suffix_units(words: pa.Array) -> np.ndarray:
    data, offsets = get_binary_buffers(words)
    suffix = np.zeros(len(words), np.int64)
    for from_end in range(1, SUFFIX_BYTES + 1):
        suffix = suffix << 8 | data[np.maximum(offsets[1:] - from_end, offsets[:-1])]
    return 1 + suffix % N_SUFFIX_BUCKETS


def _build_unit_sequence(
    words: TokenizedWords, units: np.ndarray, n_texts: int
) -> np.ndarray:
    """Concatenate the units of all texts, with the end token before, between and after them."""
    sequence = np.zeros(len(words.index) + n_texts + 1, np.int32)
    sequence[np.arange(len(words.index)) + words.text + 1] = units[words.index]
    return sequence


def _build_oov_lists(
    words: TokenizedWords,
    counts: np.ndarray,
    sequence: np.ndarray,
    n_texts: int,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Build each text's list of ``OOV_SCHEMA`` structs, adding ``extra_fields`` by distinct word."""
    occurrence_idx = np.flatnonzero((counts == 0)[words.index])
    word_idx = words.index[occurrence_idx]
    text_idx = words.text[occurrence_idx]
    position = (occurrence_idx + text_idx + 1).astype(np.int32)
    fields = {
        "word": words.distinct.take(word_idx),
        "position": position,
        "before": sequence[position - 1],
        "ending": sequence[position],
        "after": sequence[position + 1],
        **{name: values[word_idx] for name, values in extra_fields.items()},
    }
    n_oov = np.bincount(text_idx, minlength=n_texts)
    return list_array(
        pa.record_batch(fields).to_struct_array(), lengths_to_offsets(n_oov)
    )


def _count_words(batches: Batches) -> Batches:
    for _, words in _tokenize_batches(batches):
        suffix_units = _suffix_units(words.distinct)
        counts = np.bincount(words.index)
        yield pa.record_batch(
            {"word": words.distinct, "ending": suffix_units, "n": counts}
        )


def _count_bigrams(lexicon: Lexicon, n_units: int, batches: Batches) -> Batches:
    sequences = (
        _build_unit_sequence(words, lexicon.look_up(words.distinct)[0], len(rows))
        for rows, words in _tokenize_batches(batches)
    )
    return iter_and_release_memory(count_bigrams(sequences, n_units))


def _list_oov_words(lexicon: Lexicon, batches: Batches) -> Batches:
    for rows, words in _tokenize_batches(batches):
        units, counts = lexicon.look_up(words.distinct)
        sequence = _build_unit_sequence(words, units, len(rows))
        yield pa.record_batch(
            {"others": _build_oov_lists(words, counts, sequence, len(rows))}
        )


def _bigram_corrections(
    texts: DataFrame, word_counts: DataFrame, lexicon: Lexicon, n_units: int
) -> DataFrame:
    """Return count deltas that reassign the bigrams of frequent OOV words to their own units."""
    oov_lists = texts.mapInArrow(
        partial(_list_oov_words, lexicon), f"others array<struct<{OOV_SCHEMA}>>"
    )
    oov_lists = store(oov_lists.withColumn("row", monotonically_increasing_id()))
    frequent_oov = word_counts.filter(f"unit >= {FIRST_WORD_UNIT + lexicon.n_alone}")
    oov_matches = oov_lists.selectExpr("row", "inline(others)").join(
        frequent_oov, "word"
    )
    by_text = aggregate_by(oov_matches, ["row"], own_units=OWN_UNITS_AGG)
    return by_text.mapInArrow(partial(_correct_bigrams, n_units), BIGRAMS_SCHEMA)


def _changed_bigrams(own_units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, provisional units and actual units of bigrams around ``own_units``."""
    text_idx = list_parent_indices(list_lengths(own_units))
    position, before, suffix, after, unit = (
        f.to_numpy() for f in own_units.flatten().flatten()
    )

    # In a run of adjacent words, each emits its incoming bigram, and the last also its outgoing one.
    is_first = run_start_mask(text_idx, position - np.arange(len(text_idx)))
    is_last = np.roll(is_first, -1)
    previous = np.where(is_first, before, np.roll(unit, 1))
    provisional = np.hstack([[before, suffix], [suffix[is_last], after[is_last]]])
    actual = np.hstack([[previous, unit], [unit[is_last], after[is_last]]])
    return np.append(text_idx, text_idx[is_last]), provisional, actual


def _correct_bigrams(n_units: int, batches: Batches) -> Batches:
    for rows in iter_and_release_memory(batches):
        _, provisional, actual = _changed_bigrams(rows["own_units"])
        yield from replace_bigrams(provisional, actual, n_units)


def _correct_scores(
    classes: np.ndarray, step_scores: np.ndarray, batches: Batches
) -> Batches:
    for rows in batches:
        text_idx, provisional, actual = _changed_bigrams(rows["own_units"])
        deltas = (
            step_scores[tuple(classes[actual])]
            - step_scores[tuple(classes[provisional])]
        )
        score = rows["more_score"].to_numpy() + np.bincount(text_idx, deltas, len(rows))
        yield rows.drop_columns(["more_score", "own_units"]).append_column(
            "more_score", score
        )
