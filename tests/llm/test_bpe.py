"""Test BPE encoding and decoding against ``tokenizers`` and a naive reference implementation."""

import hashlib
import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heliovine.llm import queries
from heliovine.llm.batches import get_binary_buffers
from heliovine.llm.bpe import BytePairCodec
from heliovine.llm.bpe_merges import NO_MERGE_RANK, MergeTable
from heliovine.llm.tables import TOKENIZER_FILE, load_codec
from tests.llm.corpora import (
    make_df_with_extra_columns,
    make_edge_case_documents,
    read_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t \u0085\x1c'sStrevmld1²!é中🙂́",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def codec():
    return load_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_bpe_merge(word, merges):
    tokens = [bytes([value]) for value in word]
    while candidates := [
        (merges.index(p), i)
        for i, p in enumerate(zip(tokens, tokens[1:]))
        if p in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=8,
    )
)
def test_edge_case_texts_match_reference_and_round_trip(codec, library, texts):
    ids = codec.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode_batch(ids).to_pylist() == texts


def test_encodes_multiple_unicode_planes_and_very_long_words(codec, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 7), 0x10FFFF]
    long_word = "".join(random.Random(0).choices("etaoin", k=50_000))
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points),
        long_word,
        "=" * 9999,
        " " * 999 + "x",
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(codec, library, ids):
    decoded = codec.decode_batch(
        pa.array([ids, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


@pytest.mark.parametrize("seed", range(8))
def test_merge_table_boundary_check_and_encoding_match_reference(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens[:6], k=2))
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = {
        token: i
        for i, token in enumerate([bytes([v]) for v in range(256)] + tokens[2:])
    }
    merge_table = MergeTable(vocab, merges)

    pairs = list(
        product([t for t in tokens if reference_bpe_merge(t, merges) == [t]], repeat=2)
    )
    left, right = np.array([[vocab[token] for token in pair] for pair in pairs]).T
    is_valid_boundary = merge_table.stay_apart(
        left, right, np.full(len(pairs), NO_MERGE_RANK)
    )
    assert is_valid_boundary.tolist() == [
        reference_bpe_merge(a + b, merges) == [a, b] for a, b in pairs
    ]

    words = [bytes(word) for n in range(1, 9) for word in product(b"ab", repeat=n)]
    encoded, _ = merge_table.encode(*get_binary_buffers(pa.array(words)))
    assert encoded.tolist() == [
        vocab[t] for word in words for t in reference_bpe_merge(word, merges)
    ]
    assert encoded.tolist() == [
        token for word in words for token in merge_table.merge_alone(word)
    ]


def test_falls_back_to_merging_only_when_longest_match_is_wrong(codec, monkeypatch):
    merge_inputs = []
    original_merge = codec.merges.merge_in_lockstep

    def merge_spy(_, word, byte_values):
        merge_inputs.append(byte_values.tobytes())
        return original_merge(word, byte_values)

    monkeypatch.setattr(MergeTable, "merge_in_lockstep", merge_spy)
    codec.encode_batch(pa.array(["the sunshine ripens grapes in vineyards"]))
    # The longest prefix match is " ripe", but BPE merging never produces it for this word.
    assert merge_inputs == [b" ripens"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        BytePairCodec.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_documents_match_reference_and_round_trip(spark, codec, library):
    encoded_df = make_df_with_extra_columns(
        spark, make_edge_case_documents()
    ).withColumn("ids", codec.encode("text"))
    rows = encoded_df.withColumn("back", codec.decode("ids")).collect()
    assert [row.ids for row in rows] == reference_token_ids(
        library, [text for _, text in make_edge_case_documents()]
    )
    assert all(row.back == (row.text or "") for row in rows)


def test_round_trip_query_matches_reference_on_sample_corpus(
    spark, sample_dir, library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(library, texts))
    )
    assert (
        Counter(map(tuple, queries.token_round_trip(spark, sample_dir).collect()))
        == expected
    )
