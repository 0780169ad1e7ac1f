"""Byte-level BPE as Spark column functions, matching the output of the ``tokenizers`` library.

Encoding needs no shuffle. Each slice of a batch is pre-tokenized into words, and each distinct word
is encoded once, by speculation and verification (see :mod:`heliovine.llm.bpe_merges`).

A null text is treated as empty and has no tokens. Special tokens are never added, but one that
appears literally in a text is encoded as that token. Decoding treats a null list as empty, skips
null and unknown ids, and replaces invalid UTF-8 with U+FFFD. Rows are independent, so ties and
duplicates need no special handling.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from heliovine.llm.batches import (
    binary_array,
    get_binary_buffers,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    text_slices,
    iter_and_release_memory,
)
from heliovine.llm.bpe_merges import MergeTable
from heliovine.llm.bpe_words import build_char_class_table, word_offsets
from heliovine.llm.rows import text_or_empty

SLICE_BYTES = 1 << 20

# Bytes that map to themselves in a tokenizer file. The others map to U+0100 and up, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Tokenizer options that would change the token ids and must be disabled.
MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BytePairCodec:
    """Encodes texts as token ids and decodes them. Memory use scales with the vocabulary size."""

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[bytes, int],
    ):
        self.merges = MergeTable(vocab, merges)
        self.special_ids = dict(special_ids)
        self.kinds = build_char_class_table()
        id_to_token = {
            token_id: token
            for token, token_id in [*vocab.items(), *special_ids.items()]
        }
        self.unknown = max(id_to_token) + 1
        self.spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.unknown + 1)]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a byte-level BPE from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: value for index, value in enumerate(non_printable)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of integer token ids."""

        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_and_release_memory(batches):
                for chunk in text_slices(texts, SLICE_BYTES):
                    yield self.encode_batch(texts[chunk])

        return token_ids(make_valid_utf8(text_or_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text."""

        @arrow_udf("string")
        def decoded_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in slices_by_weight(list_lengths(id_lists), SLICE_BYTES):
                    yield self.decode_batch(id_lists[chunk])

        return decoded_text(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text in an Arrow array without nulls."""
        data, text_offsets = get_binary_buffers(texts)
        offsets = word_offsets(data, text_offsets, self.kinds, self.special_ids)
        words = binary_array(data, offsets).dictionary_encode()
        tokens, token_offsets = self.merges.encode(
            *get_binary_buffers(words.dictionary)
        )
        token_starts = token_offsets[:-1]
        n_tokens = np.diff(token_offsets)

        special_idx = pc.index_in(
            words.dictionary, pa.array(self.special_ids, pa.binary())
        )
        is_special = special_idx.is_valid().to_numpy(zero_copy_only=False)
        special_ids = np.fromiter(self.special_ids.values(), np.int64)
        tokens[token_starts[is_special]] = special_ids[
            special_idx.drop_null().to_numpy()
        ]
        n_tokens[is_special] = 1

        word_idx = words.indices.to_numpy()
        ids = tokens.astype(np.int32)[
            concat_ranges(token_starts[word_idx], n_tokens[word_idx])
        ]
        return list_array(
            ids,
            lengths_to_offsets(n_tokens[word_idx])[
                np.searchsorted(offsets, text_offsets)
            ],
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        data, offsets = get_binary_buffers(self.spellings.take(lookup_ids))
        texts = binary_array(data, offsets[lengths_to_offsets(list_lengths(id_lists))])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(model.get(option) for option in MODEL_OPTIONS)
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ADDED_TOKEN_OPTIONS
        )
    )
