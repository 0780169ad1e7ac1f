"""BPE-encode words by speculation and verification.

A token sequence is the BPE encoding of its bytes if and only if every token and every adjacent pair
encodes to itself (Berglund and van der Merwe, 2023), so any candidate can be verified pair by pair.
The candidate is the greedy longest match. Matching and verification are vectorised over all words,
and only the words that fail verification fall back to step-by-step merging.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

from heliovine.llm.batches import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
)

NO_MERGE_RANK = 2**31 - 1
TOKEN_BITS = 32

# Vectorised merging takes up to one iteration per byte, so longer words are merged individually.
MAX_VECTORIZED_WORD_BYTES = 32


class _IntHashTable:
    """An integer-to-integer hash table with vectorised lookups."""

    def __init__(self, entries: Mapping[int, int], default: int):
        self.keys = pd.Index(np.fromiter(entries, np.int64))
        self.values = np.array([*entries.values(), default], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[self.keys.get_indexer(keys)]


class MergeTable:
    """A byte-level BPE model: a bytes-to-id vocabulary and the merge rules in rank order."""

    def __init__(
        self, vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        self.byte_tokens = [vocab[bytes([value])] for value in range(256)]
        self.products = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        left_ids, right_ids = (
            np.array([vocab[pair[i]] for pair in merges], np.int64) for i in (0, 1)
        )
        ranks = np.arange(len(merges))
        self.rank_of_pair = dict(
            zip((left_ids << TOKEN_BITS | right_ids).tolist(), ranks.tolist())
        )
        self.ranks = _IntHashTable(self.rank_of_pair, NO_MERGE_RANK)

        # Per token: the rank of the merge that creates it and its two children (-1 for byte tokens).
        self.born, self.left_half, self.right_half = np.full(
            (3, max(vocab.values()) + 1), -1
        )
        self.born[self.products] = ranks
        self.left_half[self.products], self.right_half[self.products] = (
            left_ids,
            right_ids,
        )
        in_order = np.maximum(self.born[left_ids], self.born[right_ids]) < ranks
        if len(set(self.products)) < len(merges) or not in_order.all():
            raise ValueError("every token must come from one merge of earlier tokens")

        reachable = set(self.byte_tokens)
        for rank in np.flatnonzero(
            self.stay_apart(left_ids, right_ids, ranks)
        ).tolist():
            if left_ids[rank] in reachable and right_ids[rank] in reachable:
                reachable.add(self.products[rank])
        self._build_trie(
            {
                token: token_id
                for token, token_id in vocab.items()
                if token_id in reachable
            }
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated, non-empty words and return the token ids and per-word offsets."""
        word_idx, tokens = self.propose(data, offsets)
        pairs = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_valid = self.stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), NO_MERGE_RANK)
        )
        failed = np.zeros(len(offsets) - 1, bool)
        lengths = np.diff(offsets)
        failed[word_idx[pairs[~is_valid]]] = True

        parts = [(word_idx[~failed[word_idx]], tokens[~failed[word_idx]])]
        short_idx = np.flatnonzero(failed & (lengths <= MAX_VECTORIZED_WORD_BYTES))
        word_bytes = data[concat_ranges(offsets[short_idx], lengths[short_idx])]
        parts += self.merge_in_lockstep(
            np.repeat(short_idx, lengths[short_idx]), word_bytes
        )
        for long_idx in np.flatnonzero(failed & (lengths > MAX_VECTORIZED_WORD_BYTES)):
            merged = self.merge_alone(
                data[offsets[long_idx] : offsets[long_idx + 1]].tobytes()
            )
            parts.append((np.full(len(merged), long_idx), merged))
        word_idx, tokens = map(np.concatenate, zip(*parts))
        return tokens[np.argsort(word_idx, kind="stable")], lengths_to_offsets(
            np.bincount(word_idx)
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and token id of each greedy longest match, in order.

        All words traverse the trie together, one byte per iteration. Very long words are matched in
        chunks to bound the iteration count, which is safe because any candidate can be verified.
        """
        lengths = np.diff(offsets)
        chunk_size = 2 * self.longest
        word_idx = list_parent_indices(-(-lengths // chunk_size))
        start = offsets[word_idx] + chunk_size * (
            np.arange(len(word_idx)) - np.searchsorted(word_idx, word_idx)
        )
        end = np.minimum(start + chunk_size, offsets[word_idx + 1])
        token_at = np.full(len(data), -1)
        cursor = start.copy()
        match_end = start.copy()
        node = np.zeros(len(start), np.int64)
        while len(start):
            node = self.trie[node << 8 | data[cursor]]
            cursor += 1
            token = self.token_of_node[node]
            is_token = token >= 0
            token_at[start[is_token]], match_end[is_token] = (
                token[is_token],
                cursor[is_token],
            )
            restart = (node < 0) | (cursor == end)
            start[restart] = cursor[restart] = match_end[restart]
            node[restart] = 0
            state = (start, end, cursor, match_end, node)
            active = start < end
            start, end, cursor, match_end, node = (array[active] for array in state)
        token_starts = np.flatnonzero(token_at >= 0)
        return list_parent_indices(lengths)[token_starts], token_at[token_starts]

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return, per token pair, whether no merge ranked below ``rank_limit`` crosses its boundary.

        Undoes the merges adjacent to the boundary in reverse order. The two tokens at the boundary
        would merge if their pair's rank preceded that of the merge that consumed one of them. Ties
        in rank go to the leftmost pair.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses = self.ranks[left << TOKEN_BITS | right] < rank_limit
            is_valid[pair_idx[crosses]] = False
            left_is_newer = self.born[left] > self.born[right]
            active = ~crosses & (left_is_newer | (self.born[right] >= 0))
            rank_limit = np.where(left_is_newer, self.born[left], self.born[right] + 1)[
                active
            ]
            left = np.where(left_is_newer, self.right_half[left], left)[active]
            right = np.where(left_is_newer, right, self.left_half[right])[active]
            pair_idx = pair_idx[active]
        return is_valid

    def merge_in_lockstep(
        self, word_idx: np.ndarray, word_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE on many words, merging each one's leftmost lowest-rank pair per iteration.

        Takes the word index of each byte, and yields word indices and token ids as words complete.
        """
        tokens = np.array(self.byte_tokens)[word_bytes]
        ranks = np.empty(len(tokens), np.int64)
        changed = np.arange(len(tokens))
        while len(tokens):
            word_starts = np.flatnonzero(run_start_mask(word_idx))
            next_tokens = tokens.take(changed + 1, mode="clip")
            ranks[changed] = self.ranks[tokens[changed] << TOKEN_BITS | next_tokens]
            ranks[word_starts - 1] = NO_MERGE_RANK
            packed_min = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), word_starts
            )
            rank, pos = np.divmod(packed_min, 1 << 32)
            active = np.repeat(
                rank != NO_MERGE_RANK, np.diff(word_starts, append=len(word_idx))
            )
            yield word_idx[~active], tokens[~active]

            rank, pos = rank[rank != NO_MERGE_RANK], pos[rank != NO_MERGE_RANK]
            tokens[pos], active[pos + 1] = self.products[rank], False
            pos = np.cumsum(active)[pos] - 1
            changed = np.concatenate([pos - 1, pos])
            word_idx = word_idx[active]
            tokens = tokens[active]
            ranks = ranks[active]

    def merge_alone(self, word: bytes) -> list[int]:
        """Run exact BPE on a single word, using a heap to stay fast on long words."""
        get_rank, n = self.rank_of_pair.get, len(word)
        tokens = [*(self.byte_tokens[value] for value in word), NO_MERGE_RANK]
        next_pos = list(range(1, n + 2))
        prev_pos = list(range(-1, n))
        ranks = [
            get_rank(a << TOKEN_BITS | b, NO_MERGE_RANK)
            for a, b in zip(tokens, tokens[1:])
        ]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE_RANK]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[removed] = (
                int(self.products[rank]),
                NO_MERGE_RANK,
                NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = tokens[left] << TOKEN_BITS | tokens[next_pos[left]]
                ranks[left] = rank = get_rank(pair, NO_MERGE_RANK)
                if rank != NO_MERGE_RANK:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != NO_MERGE_RANK]

    def _build_trie(self, vocab: Mapping[bytes, int]) -> None:
        edges, terminals = {}, {}
        for token, token_id in vocab.items():
            node = 0
            for value in token:
                node = edges.setdefault(node << 8 | value, len(edges) + 1)
            terminals[node] = token_id
        self.trie = _IntHashTable(edges, -1)
        self.token_of_node = np.full(len(edges) + 2, -1)
        self.token_of_node[list(terminals)] = list(terminals.values())
        self.longest = max(map(len, vocab))
