"""Language-agnostic, document-level features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliovine.llm.batches import (
    get_binary_buffers,
    list_lengths,
    list_parent_indices,
    run_start_mask,
)
from heliovine.llm.words import TokenizedWords

# ASCII character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "exclamations": "!",
    "separators": "|",
    "symbols": "#$%&*+<=>@\\^_`{}~",
    "line_breaks": "\n",
}

FEATURES = (
    *CHARACTER_CLASSES,
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
    "word_length",
    "brevity",
)


def text_features(texts: pa.Array, words: TokenizedWords) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text. Texts without words get a row of NaN."""
    n_texts = len(texts)
    data, offsets = get_binary_buffers(texts)
    n_bytes = np.diff(offsets)
    n_words = np.bincount(words.text, minlength=n_texts)

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    byte_classes = byte_to_class[data]
    class_counts = [
        np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_index + 1), offsets)
        )
        for class_index in range(len(CHARACTER_CLASSES))
    ]

    bigram_starts = np.flatnonzero(words.text[:-1] == words.text[1:])
    text_indices, first, second = words.text[bigram_starts], *(
        words.index[bigram_starts + i] for i in (0, 1)
    )
    consecutive_repeats = np.bincount(text_indices[first == second], minlength=n_texts)
    bigrams = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
    repeated_bigrams = np.bincount(
        _find_repeated_items(text_indices, bigrams.indices.to_numpy())[0],
        minlength=n_texts,
    )

    lines = pc.split_pattern(texts, "\n")
    encoded_lines = lines.flatten().dictionary_encode()
    text_indices, line_ids = _find_repeated_items(
        list_parent_indices(list_lengths(lines)), encoded_lines.indices.to_numpy()
    )
    repeated_line_bytes = np.bincount(
        text_indices,
        pc.binary_length(encoded_lines.dictionary).to_numpy()[line_ids],
        n_texts,
    )

    per_byte = 1 / np.maximum(n_bytes, 1)
    per_word = 1 / np.maximum(n_words, 1)
    features = np.column_stack(
        [
            *(count * per_byte for count in class_counts),
            consecutive_repeats * per_word,
            repeated_bigrams * per_word,
            repeated_line_bytes * per_byte,
            np.log1p(n_bytes * per_word),
            np.sqrt(per_word),
        ]
    )
    features[n_words == 0] = np.nan
    return features


def _find_repeated_items(
    text_indices: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and item id of each occurrence after an item's first in that text."""
    keys = np.sort(text_indices << 32 | item_ids)
    return np.divmod(keys[~run_start_mask(keys)], 1 << 32)
