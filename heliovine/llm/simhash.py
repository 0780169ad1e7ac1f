"""Near-duplicate detection using SimHash and a self-join of binary tries.

The join is exact. The 64 bits are split into ``max_distance + 2`` blocks, so any two matching
fingerprints agree on at least one pair of blocks. Each pair of blocks is the prefix of one trie,
and each subtrie under that prefix is self-joined within a task. A subtrie pair that is too large
for a task is first split in Spark, using the same traversal as the tasks: follow both children,
accumulate the Hamming distance, and prune branches that exceed the maximum.

Fingerprints are deduplicated before the join, and tasks return a spanning forest, not all pairs.

A null text is treated as empty. A text with no words has fingerprint zero and is matched normally.
Every row gets a result, including duplicates. A row with a null id still connects its component,
but is not chosen as the component id.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from heliovine.llm.batches import run_start_mask, rebatch_by_group
from heliovine.llm.hamming_trie import build_tries, find_pairs_within_distance
from heliovine.llm.links import UnionFind, smallest_reachable
from heliovine.llm.rows import join_results, unpack_rows, pack_rows, to_utf8_bytes
from heliovine.operators.columns import with_columns
from heliovine.operators.grouping import aggregate_by
from heliovine.operators.joins import lookup_join, sized
from heliovine.operators.ranking import top_k_per_group
from heliovine.sources.scratch import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
MAX_SUBTRIE_SIZE = 20_000

FINGERPRINT_BITS = 64
MAX_HASHES_PER_CHUNK = 2**16 - 1

# A subtrie pair is keyed by its trie index, the mask of its prefix bits, and the two prefixes.
SUBTRIE_PAIR_KEYS = ["trie", "settled", "low", "high"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bitwise strict majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return fingerprint(to_utf8_bytes(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id`` (its group's smallest id)."""
    fingerprints = documents.select(
        col(id_column).alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    grouped_df = group_fingerprints(fingerprints, max_distance)
    return grouped_df.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id from each group."""
    row_key = struct(
        col(id_column).isNull().alias("nameless"),
        col(id_column).alias("id"),
        xxhash64(to_utf8_bytes(text_column)).alias("text_hash"),
    )
    fingerprints = documents.select(
        row_key.alias("id"), simhash(text_column, shingle_words).alias("fingerprint")
    )
    representatives = group_fingerprints(fingerprints, max_distance).filter(
        "id = component_id"
    )
    joined_df = join_results(
        pack_rows(documents, id=row_key), representatives.groupBy("id").count(), ["id"]
    )
    # Only rows with the same id and text need a shuffle to break the tie.
    deduplicated_df = top_k_per_group(
        joined_df.filter("count > 1"), ["id"], ["xxhash64(string(row))"], 1
    )
    return unpack_rows(joined_df.filter("count = 1").unionByName(deduplicated_df))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtrie_size: int = MAX_SUBTRIE_SIZE,
) -> DataFrame:
    """Append ``component_id`` to a DataFrame of ``id`` and ``fingerprint``.

    ``max_subtrie_size`` limits the size of subtries joined in a task and never affects the result.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS - 2 or max_subtrie_size < 1:
        raise ValueError(
            f"need a distance from 0 to {FINGERPRINT_BITS - 2} and a positive subtrie size"
        )
    fingerprints = store(fingerprints)
    nodes = store(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("id").alias("id")
        )
    )
    edges = (
        _subtrie_pairs(nodes.select("node"), max_distance, max_subtrie_size)
        .repartition(*SUBTRIE_PAIR_KEYS)
        .sortWithinPartitions("low", *SUBTRIE_PAIR_KEYS, "own", "node")
        .mapInArrow(partial(_join_subtries, max_distance), "a long, b long")
    )
    components = smallest_reachable(nodes, edges).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"], unshuffled=True)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = len(words) - shingle_size + 1
    for _ in range(0, n_shingles, MAX_HASHES_PER_CHUNK):
        chunk = np.fromiter(islice(hashes, MAX_HASHES_PER_CHUNK), np.uint64)
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _prefix_masks(max_distance: int) -> list[int]:
    """Return the bitmask of the two prefix blocks for each trie."""
    blocks = np.array_split(
        np.int64(1) << np.arange(FINGERPRINT_BITS), max_distance + 2
    )
    return [int(left.sum() | right.sum()) for left, right in combinations(blocks, 2)]


def _subtrie_pairs(nodes: DataFrame, max_distance: int, max_size: int) -> DataFrame:
    """Return one row per fingerprint and subtrie pair, splitting subtries above ``max_size``."""
    masks = ", ".join(f"{mask}L" for mask in _prefix_masks(max_distance))
    tries = nodes.selectExpr("node", f"posexplode(array({masks})) AS (trie, settled)")
    pending_df = _add_pair_keys(with_columns(tries, partner="node & settled"))
    completed_df = pending_df.limit(0)
    while True:
        pair_sizes = aggregate_by(
            pending_df,
            SUBTRIE_PAIR_KEYS,
            n_low="count_if(own = low)",
            n_high="count_if(own = high)",
        )
        oversized_pairs = sized(
            pair_sizes.filter(f"greatest(n_low, n_high) > {max_size}")
        )
        if not oversized_pairs.n_bytes:
            return completed_df.unionByName(pending_df)
        joined_df = store(
            lookup_join(
                pending_df, oversized_pairs, SUBTRIE_PAIR_KEYS, "left", unshuffled=True
            )
        )
        completed_df = completed_df.unionByName(
            joined_df.filter("n_low IS NULL").select(pending_df.columns)
        )
        children = _descend(joined_df.filter("n_low > 0 AND n_high > 0"))
        pending_df = store(
            children.filter(f"bit_count(low ^ high) <= {max_distance}").select(
                pending_df.columns
            )
        )


def _descend(df: DataFrame) -> DataFrame:
    """Split each subtrie pair into child pairs on the bit that best halves its larger subtrie."""
    larger_subtries = df.filter("own = if(n_low >= n_high, low, high)")
    bits = larger_subtries.selectExpr(
        *SUBTRIE_PAIR_KEYS,
        "node",
        f"explode(sequence(0, {FINGERPRINT_BITS - 1})) AS bit",
    )
    bit_imbalance = aggregate_by(
        bits, [*SUBTRIE_PAIR_KEYS, "bit"], lean="abs(sum(2 * getbit(node, bit) - 1))"
    )
    split_bits = aggregate_by(
        bit_imbalance, SUBTRIE_PAIR_KEYS, fork="1L << min(struct(lean, bit)).bit"
    )
    children = lookup_join(
        df, split_bits, SUBTRIE_PAIR_KEYS, unshuffled=True
    ).selectExpr(
        "node",
        "trie",
        "settled | fork AS settled",
        "explode(array(partner, partner | fork)) AS partner",
    )
    return _add_pair_keys(children)


def _add_pair_keys(df: DataFrame) -> DataFrame:
    prefix = "node & settled"
    return with_columns(
        df,
        own=prefix,
        low=f"least({prefix}, partner)",
        high=f"greatest({prefix}, partner)",
    )


def _join_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, pair_ids in rebatch_by_group(batches, SUBTRIE_PAIR_KEYS):
        nodes = batch["node"].to_numpy()
        subtrie_starts = np.flatnonzero(
            run_start_mask(pair_ids, batch["own"].to_numpy())
        )
        self_joins = np.flatnonzero(
            (batch["low"].to_numpy() == batch["high"].to_numpy())[subtrie_starts]
        )
        high_subtries = np.flatnonzero(~run_start_mask(pair_ids[subtrie_starts]))
        left = np.concatenate([self_joins, high_subtries - 1])
        right = np.concatenate([self_joins, high_subtries])
        union_find = UnionFind(len(nodes))
        for edges in find_pairs_within_distance(
            build_tries(nodes, subtrie_starts), left, right, max_distance
        ):
            union_find.link(*edges)
        is_non_root = nodes != nodes[union_find.roots]
        yield pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[union_find.roots[is_non_root]]}
        )
