"""Tokenization of text batches into dictionary-encoded words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliovine.llm.batches import list_lengths, list_parent_indices


class TokenizedWords(NamedTuple):
    """A vocabulary (``distinct``), with each token's vocabulary ``index`` and source ``text`` index."""

    distinct: pa.Array
    index: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    text_indices = list_parent_indices(list_lengths(tokens))[is_word]
    return TokenizedWords(words.dictionary, words.indices.to_numpy(), text_indices)
