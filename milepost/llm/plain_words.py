"""Vectorised pre-tokenization for tokenizers that use end-of-word markers."""

import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from milepost.llm.blocks import CodePointBuffer, to_list_array

# Standard pre-tokenization for vocabularies with end-of-word markers, in tokenizer file format.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
STANDARD_TOKENIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Code points that are stable across Unicode versions. Texts with any others fall back to the slower
# normaliser and pre-tokenizer of the tokenizers package, which uses its own Unicode tables.
FAST_PATH_CODE_POINTS = {
    "Latin, Greek and Cyrillic": (0x0000, 0x052F),
    "Hebrew letters": (0x05D0, 0x05EA),
    "Arabic": (0x0620, 0x06FF),
    "accented letters and punctuation": (0x1E00, 0x208E),
    "symbols": (0x20A0, 0x27BF),
    "kana": (0x3000, 0x30FF),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
    "variation selectors": (0xFE00, 0xFE0F),
    "full-width forms": (0xFF00, 0xFFFD),
    "emoji": (0x1F300, 0x1FAFF),
}
_NON_FAST_PATH_PATTERN = re.compile(
    f"[^{''.join(f'{chr(first)}-{chr(last)}' for first, last in FAST_PATH_CODE_POINTS.values())}]"
)

_CONTRACTIONS = re.findall(r"'(\w+)", _WORD_PATTERN)
_SPACE, _LETTER, _NUMERAL, _OTHER = np.arange(4, dtype=np.int8)


def is_fast_path_eligible(text: str) -> bool:
    """Check whether a text contains only ``FAST_PATH_CODE_POINTS``."""
    return text.isascii() or not _NON_FAST_PATH_PATTERN.search(text)


def pretokenize_fast(texts: Iterable[str]) -> pa.ListArray:
    """Split fast-path-eligible texts into the same words as ``STANDARD_TOKENIZER_STEPS``."""
    # The tokenizer lowercases one character at a time, so lowercasing never yields a final sigma.
    normalised = [
        unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in texts
    ]
    characters = CodePointBuffer(normalised)
    codes = characters.codes
    char_classes = characters.passing(_classify_characters)
    is_start = (np.diff(char_classes, prepend=np.int8(-1)) != 0) | (
        char_classes == _NUMERAL
    )
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    starts = np.flatnonzero(is_start)
    encoded = "\n".join([*normalised, ""]).encode()
    lead_byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) >> 6 != 0b10)
    offsets = np.append(lead_byte_offsets[starts], len(encoded)).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(encoded)
    )
    word_indices = np.flatnonzero(char_classes[starts] != _SPACE)
    return to_list_array(
        characters.count_per_text(starts[word_indices]), segments.take(word_indices)
    )


def _classify_characters(alphabet: np.ndarray) -> np.ndarray:
    # Exclude the four separator control characters, which Python also treats as whitespace.
    is_space = np.strings.isspace(alphabet) & ~np.isin(
        alphabet, list("\x1c\x1d\x1e\x1f")
    )
    conditions = [
        is_space,
        np.strings.isalpha(alphabet),
        np.strings.isnumeric(alphabet),
    ]
    return np.select(conditions, [_SPACE, _LETTER, _NUMERAL], _OTHER)
