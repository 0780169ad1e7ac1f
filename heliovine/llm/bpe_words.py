"""Pre-tokenize texts into the words within which byte-level BPE applies its merges.

Word boundaries follow the standard pattern below, and are computed for a whole batch by comparing
adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?other symbols|whitespace not before a word|whitespace
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, normalizers

from heliovine.llm.batches import run_start_mask

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Every Unicode version adds letters, so the table is derived from the ``tokenizers`` library,
    whose Unicode version may differ from Python's.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_table = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        WHITE_SPACE: r"\s",
    }.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        class_table[_code_points(matched_chars)] = char_class
    return class_table


def word_offsets(
    data: np.ndarray,
    offsets: np.ndarray,
    class_table: np.ndarray,
    special_tokens: Collection[bytes],
) -> np.ndarray:
    """Return the byte offsets of the words in concatenated UTF-8 texts.

    Each occurrence of one of the ``special_tokens`` is a single word and acts as a text boundary.
    """
    raw = data.tobytes()
    code_points = _code_points(raw.decode())
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        char_offsets, _find_occurrences(raw, offsets, special_tokens)
    )
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(char_offsets, offsets)] = is_text_boundary[
        special_spans.ravel()
    ] = True

    char_classes = class_table[code_points]
    is_split = is_text_boundary | np.append(run_start_mask(char_classes), True)
    before_word = np.flatnonzero(
        (char_classes == WHITE_SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[before_word] = True
    is_split[before_word[code_points[before_word] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_split[matches + 1], is_split[matches + len(contraction)] = False, True

    for start, end in special_spans:
        is_split[start + 1 : end] = False
    return char_offsets[is_split]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _find_occurrences(
    raw: bytes, offsets: np.ndarray, words: Collection[bytes]
) -> np.ndarray:
    """Return the byte spans of ``words`` within each text, using leftmost-longest matching."""
    present = sorted((word for word in words if word in raw), key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, present)))
    text_spans = zip(offsets[:-1], offsets[1:]) if present else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
