"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in functions.

Stop words are common in prose and rare in menus and advertisements. A spot signature is a stop word
(the anchor) plus the chain of content words that follows it, and a fingerprint is the set of a
text's signatures. Similar fingerprints must have similar lengths, so they are partitioned by
length, and Jaccard similarity is only computed for the candidate pairs that survive pruning.

Words are lowercased runs of letters and digits. A null text is treated as empty. If a text has too
few signatures to represent it, every word is used as an anchor, and a text without words is hashed
into a single signature. Fingerprints are therefore never empty, and identical texts have similarity
1. Every input row gets a result, including duplicate rows. A row with a null id can connect a
group, but is never chosen as its representative.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collate,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from heliovine.llm.links import smallest_reachable
from heliovine.llm.rows import text_or_empty
from heliovine.operators.columns import with_columns
from heliovine.operators.components import connected_components
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import (
    hot_key_condition,
    lookup_join,
    sized,
    materialize_to_parquet,
)
from heliovine.operators.ranking import over_clause
from heliovine.sources.scratch import store

MIN_SIMILARITY = 0.8

# Prose has a spot signature every few words. Above this many words per distinct signature, the
# signatures are too sparse to represent the text.
MAX_WORDS_PER_SPOT = 20

# Pruning bounds are relaxed by this margin so that rounding cannot drop a pair at the threshold.
ROUNDING_MARGIN = 1e-9

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from has have in is it not of on or that the this to was were with
    auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec ce dans de du en est et la le les pas pour que qui sur un une
    al con del el es las lo los para por se su una y
""".split()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """The anchor words, the number of content words per signature, and the step between them."""

    anchors: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 4
    distance: int = 1


def spot_signatures(
    text: Column | str, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return a text's fingerprint: the sorted, distinct 64-bit hashes of its signatures."""

    def hash_signature(anchor: Column, tokens: Column, start: Column) -> Column:
        offsets = range(
            config.distance - 1, config.distance * config.chain_length, config.distance
        )
        return xxhash64(anchor, *[get(tokens, start + offset) for offset in offsets])

    def build_signatures(words: Column) -> Column:
        anchor_positions = transform(
            words, lambda word, i: when(word.isin(*config.anchors), i)
        )

        def hash_anchor_chains(content_words: Column) -> Column:
            # The i-th anchor, at word position pos, is preceded by pos - i content words.
            chain_starts = F.filter(
                array_compact(anchor_positions),
                lambda pos, i: pos - i < size(content_words),
            )
            return transform(
                chain_starts,
                lambda pos, i: hash_signature(words[pos], content_words, pos - i),
            )

        anchor_signatures = _let(
            F.filter(words, lambda word: ~word.isin(*config.anchors)),
            hash_anchor_chains,
        )
        word_signatures = transform(
            words, lambda word, i: hash_signature(word, words, i + 1)
        )
        fallback = when(size(words) > 0, word_signatures).otherwise(
            array(xxhash64(full_text))
        )
        min_signatures = greatest(size(words) / MAX_WORDS_PER_SPOT, lit(1))
        return _let(
            array_distinct(anchor_signatures),
            lambda signatures: when(
                size(signatures) >= min_signatures, signatures
            ).otherwise(fallback),
        )

    full_text = text_or_empty(text)
    lowercased = collate(lower(collate(full_text, "UNICODE")), "UTF8_BINARY")
    words = array_remove(split(lowercased, r"[^\p{L}\p{M}\p{N}]+"), "")
    return sort_array(array_distinct(_let(words, build_signatures)))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints."""
    intersection_size = size(array_intersect(left, right))
    return _let(
        intersection_size,
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def length_partition(length: Column, min_likeness: float = MIN_SIMILARITY) -> Column:
    """Map a length to a geometric partition, so similar fingerprints are at most one apart."""
    return floor(ln(length) / -math.log(min_likeness - ROUNDING_MARGIN))


def is_similar(
    left: Column | str, right: Column | str, min_likeness: float = MIN_SIMILARITY
) -> Column:
    """Check whether Jaccard similarity meets the threshold, applying a length filter first."""
    lengths = size(left), size(right)
    passes_length_filter = least(*lengths) >= (
        min_likeness - ROUNDING_MARGIN
    ) * greatest(*lengths)
    return when(
        passes_length_filter, jaccard_similarity(left, right) >= min_likeness
    ).otherwise(False)


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_likeness: float = MIN_SIMILARITY,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return each document's id, ``n_signatures`` and ``component_id`` (its group's smallest id).

    The groups exactly match those of an all-pairs comparison. Identical fingerprints are
    deduplicated first. Each entry in a posting list of the inverted index is then compared with the
    list's shortest fingerprint, which connects a large group of near-duplicates in linear time. A
    second pass only compares members of different groups. Full fingerprints are only joined for
    candidate pairs.
    """
    if not ROUNDING_MARGIN < min_likeness <= 1:
        raise ValueError("the likeness must be above 0 and at most 1")
    fingerprints = documents.select(
        col(id_column).alias("id"),
        spot_signatures(text_column, config).alias("signatures"),
    )
    digest_expr = (
        "named_struct('a', xxhash64(signatures), 'b', xxhash64(n, signatures))"
    )
    fingerprints = with_columns(fingerprints, n="size(signatures)")
    fingerprints = store(
        with_columns(
            fingerprints, digest=digest_expr, node="monotonically_increasing_id()"
        )
    )
    nodes = store(
        aggregate_by(fingerprints, ["digest"], node="min(node)", id="min(id)")
    )
    distinct_fingerprints = _deduplicate_fingerprints(
        fingerprints.select("node", "n", "signatures"), nodes
    )

    postings = store(_build_prefix_index(distinct_fingerprints, min_likeness))
    edges = store(
        _verify_pairs(
            _leader_candidate_pairs(postings, min_likeness),
            distinct_fingerprints,
            min_likeness,
        )
    )
    grouped = lookup_join(
        postings, connected_components(edges), ["node"], "left", unshuffled=True
    )
    grouped = store(with_columns(grouped, component="coalesce(component, node)"))
    cross_edges = _verify_pairs(
        _cross_group_candidate_pairs(grouped, min_likeness),
        distinct_fingerprints,
        min_likeness,
    )

    groups = smallest_reachable(nodes, edges.unionByName(cross_edges))
    labelled = lookup_join(
        fingerprints,
        groups.select("digest", "component_id"),
        ["digest"],
        unshuffled=True,
    )
    return labelled.selectExpr(
        f"id AS `{id_column}`", "n AS n_signatures", "component_id"
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Catalyst would re-evaluate it per array element."""
    return transform(array(value), func)[0]


def _deduplicate_fingerprints(fingerprints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep one row per distinct materialized fingerprint. The result is cheap to read again."""
    duplicates = sized(fingerprints.select("node").join(nodes, "node", "left_anti"))
    deduplicated = lookup_join(
        fingerprints, duplicates, ["node"], "left_anti", unshuffled=True
    )
    return deduplicated if duplicates.fits_broadcast else store(deduplicated)


def _with_frequency(signatures: DataFrame) -> DataFrame:
    """Add the frequency of each row's signature, using a single shuffle.

    A table of all counts would grow with the corpus and need a second shuffle to join, so only the
    few hot keys that could overload a task are aggregated and joined back. The rest use a window.
    """
    is_hot = hot_key_condition(signatures, ["signature"])
    hot_rows = signatures.filter(is_hot)
    regular_rows = signatures.filter(~is_hot)
    hot_counts = aggregate_by(hot_rows, ["signature"], frequency="count(*)")
    return with_columns(
        regular_rows, frequency=f"count(*) {over_clause(['signature'])}"
    ).unionByName(lookup_join(hot_rows, hot_counts, ["signature"], unshuffled=True))


def _build_prefix_index(fingerprints: DataFrame, min_likeness: float) -> DataFrame:
    """Index the rarest signatures of each fingerprint by signature and length partition.

    With signatures ordered from rare to frequent, ``rest`` is the length of the suffix starting at
    the current one. If that is the first signature two fingerprints share, their overlap is at most
    the smaller ``rest``. Each fingerprint is indexed in its own partition and the one below.
    ``is_short_side`` marks entries that could be the shorter side of a similar pair, which requires
    a larger ``rest``.
    """
    threshold = min_likeness - ROUNDING_MARGIN
    signatures = fingerprints.selectExpr(
        "node", "n", "explode(signatures) AS signature"
    )
    ranked = with_columns(
        _with_frequency(signatures).filter("frequency > 1"),
        rest=f"row_number() {over_clause(['node'], ['frequency DESC', 'signature'])}",
    ).withColumn("own", length_partition(col("n"), min_likeness))
    prefixes = ranked.filter(f"rest >= {threshold}D * n")
    postings = with_columns(prefixes, part="explode(array(own, own - 1))")
    is_short_side = f"part = own AND rest >= {2 * threshold / (1 + threshold)}D * n AS is_short_side"
    return postings.selectExpr("signature", "part", "node", "n", "rest", is_short_side)


def _leader_candidate_pairs(postings: DataFrame, min_likeness: float) -> DataFrame:
    short_sides = postings.filter("is_short_side")
    leaders = aggregate_by(
        short_sides, ["signature", "part"], short="min(struct(n, node, rest))"
    )
    candidates = lookup_join(postings, leaders, ["signature", "part"], unshuffled=True)
    return _filter_candidate_pairs(candidates, min_likeness)


def _cross_group_candidate_pairs(postings: DataFrame, min_likeness: float) -> DataFrame:
    short_sides = postings.filter("is_short_side").selectExpr(
        "signature", "part", "component AS other", "struct(n, node, rest) AS short"
    )
    components_per_key = short_sides.drop("short").distinct()
    probes = lookup_join(
        postings, components_per_key, ["signature", "part"], unshuffled=True
    )
    candidates = lookup_join(
        probes.filter("component <> other"), short_sides, ["signature", "part", "other"]
    )
    return _filter_candidate_pairs(candidates, min_likeness)


def _filter_candidate_pairs(candidates: DataFrame, min_likeness: float) -> DataFrame:
    threshold = min_likeness - ROUNDING_MARGIN
    overlap_filter = (
        f"least(rest, short.rest) >= {threshold / (1 + threshold)}D * (n + short.n)"
    )
    order_filter = "short.n < n OR short.n = n AND short.node < node"
    return (
        candidates.filter(overlap_filter)
        .filter(order_filter)
        .selectExpr("short.node AS a", "node AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, fingerprints: DataFrame, min_likeness: float
) -> DataFrame:
    pairs = store(pairs)
    candidate_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
    lookup = materialize_to_parquet(
        lookup_join(
            fingerprints, candidate_nodes, ["node"], "left_semi", unshuffled=True
        )
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, lookup.select(f"node AS {side}", f"signatures AS of_{side}"), [side]
        )
    return pairs.filter(is_similar("of_a", "of_b", min_likeness)).select("a", "b")
