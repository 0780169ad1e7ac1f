"""Document quality scoring with a text classifier and empirical Bayes site priors.

The classifier gives each document a log-likelihood ratio of good versus bad, which is added to the
prior log odds of its site. The prior is the mean quality of the other documents under the same
path, shrunk toward the mean of the rest of the host, which is in turn shrunk toward the corpus
mean. Shrinkage at each level is estimated from the variance between paths and between hosts, using
the method of moments over all documents. Sparse sites therefore fall back to the corpus prior,
large sites use their own, and borderline documents are decided by the rest of their site. Priors
are leave-one-out: no document contributes to its own.

Texts classified as toxic are rejected regardless of their quality or site.

Null texts and texts with no words have quality 0 and do not affect site priors. A null host or path
is treated as a regular site. Every row is scored, and duplicate rows each count toward their site.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    when,
)

from heliovine.llm.batches import list_array, text_slices, iter_and_release_memory
from heliovine.llm.markers import learn_markers, marker_features
from heliovine.llm.rows import unpack_rows, pack_rows, text_or_empty
from heliovine.llm.text_features import FEATURES, text_features
from heliovine.llm.words import TokenizedWords, split_words
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join
from heliovine.operators.ranking import top_k
from heliovine.sources.scratch import checkpoint, store

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY = 0.5

# Assumes that dropping a non-toxic text costs four times as much as keeping a toxic one.
MAX_TOXICITY = 0.8

SLICE_BYTES = 1 << 20
L2_PENALTY = 1.0
NEWTON_STEPS = 50

# Lower and upper bounds on a prior's strength, as an equivalent number of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e9)

# Clamp site priors away from 0 and 1 so that strong evidence from the text can override them.
PRIOR_MARGIN = 0.01


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression model of toxicity, with features derived from the ``markers`` terms."""

    markers: pa.Array
    weights: tuple[float, ...]
    offset: float

    def chance(self, words: TokenizedWords, n_texts: int) -> np.ndarray:
        """Return each text's probability of being toxic, or 0 if it contains no marker."""
        features = marker_features(words, n_texts, self.markers)
        return features[:, 0] * _sigmoid(features @ self.weights + self.offset)


@dataclass(frozen=True)
class QualityClassifier:
    """Linear log-likelihood ratio model over ``FEATURES``, with its training set's log odds."""

    weights: tuple[float, ...]
    offset: float
    training_log_odds: float
    toxicity: ToxicityClassifier | None = None

    def assess(self, text: Column | str) -> Column:
        """Score a text and return a struct of ``evidence`` and ``toxicity``.

        ``evidence`` is the good-versus-bad log-likelihood ratio in nats, or null without words.
        """

        @arrow_udf("struct<evidence: double, toxicity: double>")
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, words in _tokenize_batches(batches):
                evidence = text_features(texts, words) @ self.weights + self.offset
                n_texts = len(texts)
                toxicity = (
                    self.toxicity.chance(words, n_texts)
                    if self.toxicity
                    else np.zeros(n_texts)
                )
                fields = [pa.array(evidence, from_pandas=True), toxicity]
                yield pa.StructArray.from_arrays(fields, ["evidence", "toxicity"])

        # Nondeterministic so Catalyst does not copy the UDF into a filter and evaluate it twice.
        return score_texts.asNondeterministic()(text_or_empty(text))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    toxic_column: str | None = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Fit logistic regressions on at most ``max_training_rows`` labelled ids, sampled by hash.

    Labels are 1 for good and 0 for bad. Other labels and null ids are ignored. An id with multiple
    labels uses their mean, and one with multiple texts uses the first in sort order. If either
    class is missing, all texts get zero evidence and every text that has words is kept.

    Toxic text can be well written, so a separate model is trained on the binary ``toxic_column``.
    If that column or either of its classes is missing, no text is classified as toxic.
    """
    toxic_label = col(toxic_column) if toxic_column in labels.columns else lit(None)
    parsed_labels = labels.select(
        col(id_column).alias("id"),
        *(
            when(label.cast("double").isin(0, 1), label.cast("double")).alias(name)
            for name, label in {"good": col(label_column), "toxic": toxic_label}.items()
        ),
    )
    valid_labels = parsed_labels.where(
        "id IS NOT NULL AND coalesce(good, toxic) IS NOT NULL"
    )
    mean_labels = aggregate_by(
        valid_labels, ["id"], good="avg(good)", toxic="avg(toxic)"
    )
    sampled_labels = broadcast(
        top_k(mean_labels, ["xxhash64(id)", "id"], max_training_rows)
    )
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    examples = store(
        aggregate_by(
            texts.join(sampled_labels, "id"), mean_labels.columns, text="min(text)"
        )
    )
    return replace(_fit_quality(examples), toxicity=_fit_toxicity(examples))


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its top-level directory, or nulls if malformed."""
    host = lower(try_parse_url(url, lit("HOST")))
    path = try_parse_url(url, lit("PATH"))
    return regexp_replace(host, r"^www\.", ""), regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    text_column: str = "text",
    min_quality: float = MIN_QUALITY,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Append ``quality``, the posterior probability of being good, and a ``keep`` flag.

    ``keep`` requires ``quality >= min_quality`` and ``toxicity <= max_toxicity``. ``text_quality``
    is the classifier-only score, and ``host_prior`` and ``path_prior`` are the site priors. Texts
    are scanned twice, and shuffled only if the number of sites is very large.
    """
    scored_df = pack_rows(
        documents, host=host, path=path, found=classifier.assess(text_column)
    )
    scored_df = scored_df.select("row", "host", "path", "found.*")
    scored_df = with_columns(
        scored_df, own=_sigmoid_sql(f"evidence + {classifier.training_log_odds}D")
    )
    aggregations = {"n": "count(own)", "total": "sum(own)", "squares": "sum(own * own)"}
    path_stats = checkpoint(
        aggregate_by(scored_df, ["host", "path"], **aggregations).where("n > 0")
    )
    joined_df = lookup_join(
        scored_df, _compute_site_priors(path_stats), ["host", "path"], "left"
    )
    joined_df = with_columns(
        joined_df, path_prior="(total - own + worth * host_prior) / (n - 1 + worth)"
    )
    prior = f"greatest({PRIOR_MARGIN}D, least({1 - PRIOR_MARGIN}D, path_prior))"
    posterior = expr(_sigmoid_sql(f"evidence + ln({prior} / (1 - {prior}))"))
    quality = coalesce(posterior, lit(0.0))
    return unpack_rows(
        joined_df,
        "host_prior",
        "path_prior",
        "toxicity",
        text_quality=coalesce("own", lit(0.0)),
        quality=quality,
        keep=(quality >= min_quality) & (col("toxicity") <= max_toxicity),
    )


def filter_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    text_column: str = "text",
    min_quality: float = MIN_QUALITY,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Return the documents that :func:`score_quality` flags as ``keep``, unchanged."""
    packed_df = pack_rows(documents, host=host, path=path, text=col(text_column))
    site_columns = col("host"), col("path")
    scored_df = score_quality(
        packed_df, classifier, *site_columns, "text", min_quality, max_toxicity
    )
    return unpack_rows(scored_df.where("keep"))


def _tokenize_batches(
    batches: Iterator[pa.Array],
) -> Iterator[tuple[pa.Array, TokenizedWords]]:
    for texts in iter_and_release_memory(batches):
        for batch_slice in text_slices(texts, SLICE_BYTES):
            yield texts[batch_slice], split_words(texts[batch_slice])


def _collect_training_data(
    examples: DataFrame,
    label_column: str,
    feature_fn: Callable[[pa.Array, TokenizedWords], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of examples that have words, in a deterministic order."""

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in starmap(feature_fn, _tokenize_batches(batches)):
            yield list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )

    labelled_df = examples.where(
        col(label_column).isNotNull() & col("text").rlike(r"\S")
    )
    rows = sorted(labelled_df.select(extract_features("text"), label_column).collect())
    return np.array([x for x, _ in rows]), np.array([y for _, y in rows], float)


def _fit_quality(examples: DataFrame) -> QualityClassifier:
    features, labels = _collect_training_data(examples, "good", text_features)
    if len(set(labels)) < 2:
        return QualityClassifier(
            (0.0,) * len(FEATURES), 0.0, float(-np.log(PRIOR_MARGIN))
        )
    weights, intercept = _fit_logistic(features, labels)
    log_odds = float(np.log(labels.sum() / (1 - labels).sum()))
    return QualityClassifier(weights, intercept - log_odds, log_odds)


def _fit_toxicity(examples: DataFrame) -> ToxicityClassifier | None:
    # Deduplicate texts, or every rare word in a heavily duplicated toxic text would be a marker.
    labelled_df = examples.where("toxic IS NOT NULL")
    deduplicated_df = store(
        aggregate_by(labelled_df, ["text"], toxic="avg(toxic) > 0.5")
    )
    markers = learn_markers(deduplicated_df)
    if not len(markers.terms):
        return None

    def extract_features_per_lexicon(
        texts: pa.Array, words: TokenizedWords
    ) -> np.ndarray:
        lexicons = markers.without_toxic, markers.without_other
        return np.hstack(
            [marker_features(words, len(texts), terms) for terms in lexicons]
        )

    features, labels = _collect_training_data(
        deduplicated_df, "toxic", extract_features_per_lexicon
    )
    if len(set(labels)) < 2:
        return None
    leave_one_out_features = np.where(labels[:, None] == 1, *np.hsplit(features, 2))
    return ToxicityClassifier(
        markers.terms, *_fit_logistic(leave_one_out_features, labels)
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit a ridge logistic regression by Newton's method and return its weights and intercept."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(coefs))
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - L2_PENALTY * coefs
        )
    weights = coefs[:-1] / std
    return tuple(weights.tolist()), float(coefs[-1] - weights @ mean)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_site_priors(path_stats: DataFrame) -> DataFrame:
    """Compute each path's leave-one-out ``host_prior`` and its strength in documents (``worth``).

    A path is only one sample from its host, so its weight in the host mean saturates as it grows.
    """
    corpus_mean, host_strength, path_strength = (
        f"{value}D" for value in _estimate_priors(path_stats)
    )
    path_stats = with_columns(
        path_stats, weight=f"1 / (1 / n + 1 / {path_strength})", mean="total / n"
    )
    host_stats = aggregate_by(
        path_stats,
        ["host"],
        host_weight=f"sum(weight) + {host_strength}",
        host_total=f"sum(weight * mean) + {host_strength} * {corpus_mean}",
    )
    site_priors = with_columns(
        lookup_join(path_stats, host_stats, ["host"], unshuffled=True),
        host_prior="(host_total - weight * mean) / (host_weight - weight)",
        worth=f"1 / (1 / (host_weight - weight) + 1 / {path_strength})",
    )
    return site_priors.select("host", "path", "n", "total", "host_prior", "worth")


def _estimate_priors(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, measured in documents.

    Uses a nested analysis of variance (ANOVA). A prior's strength is the within-path variance
    divided by the variance between hosts, or by the variance between the paths of a host.
    """
    host_stats = aggregate_by(
        path_stats,
        ["host"],
        host_n="sum(n)",
        host_total="sum(total)",
        n_paths="count(*)",
        squares="sum(squares)",
        path_squares="sum(total * total / n)",
        size_squares="sum(double(n) * n)",
    )
    corpus_stats = aggregate_by(
        host_stats,
        [],
        n="sum(host_n)",
        n_hosts="count(*)",
        n_paths="sum(n_paths)",
        mean="try_divide(sum(host_total), sum(host_n))",
        within_paths="sum(squares - path_squares)",
        within_hosts="sum(path_squares - host_total * host_total / host_n)",
        host_squares="sum(host_total * host_total / host_n)",
        path_sizes="sum(size_squares / host_n)",
        path_size="try_divide(sum(size_squares), sum(host_n))",
        host_size="try_divide(sum(double(host_n) * host_n), sum(host_n))",
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not corpus_stats.n_hosts:
        return 0.5, max_strength, max_strength

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0) / divisor if divisor > 1e-6 else 0.0

    between_hosts_ss = corpus_stats.host_squares - corpus_stats.n * corpus_stats.mean**2
    # If every path (or every host) has one document, the variance at that level counts as noise.
    if corpus_stats.n > corpus_stats.n_paths:
        noise_variance = estimate_variance(
            corpus_stats.within_paths, corpus_stats.n - corpus_stats.n_paths
        )
    elif corpus_stats.n > corpus_stats.n_hosts:
        noise_variance = estimate_variance(
            corpus_stats.within_hosts, corpus_stats.n - corpus_stats.n_hosts
        )
    else:
        noise_variance = estimate_variance(between_hosts_ss, corpus_stats.n - 1)
    path_variance = estimate_variance(
        corpus_stats.within_hosts
        - (corpus_stats.n_paths - corpus_stats.n_hosts) * noise_variance,
        corpus_stats.n - corpus_stats.path_sizes,
    )
    explained_ss = (corpus_stats.n_hosts - 1) * noise_variance + (
        corpus_stats.path_sizes - corpus_stats.path_size
    ) * path_variance
    host_variance = estimate_variance(
        between_hosts_ss - explained_ss, corpus_stats.n - corpus_stats.host_size
    )

    def prior_strength(variance: float) -> float:
        return (
            min(max(noise_variance / variance, min_strength), max_strength)
            if variance
            else max_strength
        )

    return (
        corpus_stats.mean,
        prior_strength(host_variance),
        prior_strength(path_variance),
    )


def _sigmoid_sql(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"
