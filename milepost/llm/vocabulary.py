"""Pre-tokenization and byte-level BPE encoding driven by a tokenizer file."""

import heapq
import json
import re
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from milepost.llm.blocks import (
    interleave,
    to_list_array,
    sizes_to_offsets,
    to_utf8_bytes,
)
from milepost.llm.plain_words import (
    STANDARD_TOKENIZER_STEPS,
    is_fast_path_eligible,
    pretokenize_fast,
)

_LONG_WORD_BYTES = 64


class Vocabulary:
    """Tokens and merge rules from a ``tokenizer.json``. Truncation and padding are not applied."""

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = spec["model"]
        steps = _get_stage_steps(spec["normalizer"]) + _get_stage_steps(
            spec["pre_tokenizer"]
        )
        _require_supported(spec, steps)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._cuts_plain_words = steps == STANDARD_TOKENIZER_STEPS

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        byte_chars = _bytes_to_unicode()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._to_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._inner_ids = np.array([vocab[char] for char in byte_chars])
        self._last_ids = np.array([vocab[char + word_suffix] for char in byte_chars])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], int
        )

        self.decodes_to_bytes = spec["decoder"] is not None
        self._ids = vocab | self.special_ids

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into special tokens and normalised words, the units of BPE."""
        strings = texts.to_pylist()
        use_fast_path = np.fromiter(map(self._is_plain, strings), bool)
        slow_path_words = pa.array(
            map(self._words_of, compress(strings, ~use_fast_path)),
            pa.list_(pa.string()),
        )
        return interleave(
            use_fast_path,
            pretokenize_fast(compress(strings, use_fast_path)),
            slow_path_words,
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's bytes as token ids.

        The leftmost pair with the lowest merge rank is merged until no merge rule applies.
        """
        sizes, byte_values = to_utf8_bytes(words)
        ids = self._inner_ids[byte_values]
        last_positions = sizes.cumsum() - 1
        ids[last_positions] = self._last_ids[byte_values[last_positions]]
        is_long = sizes > _LONG_WORD_BYTES
        long_words = to_list_array(sizes, ids).filter(is_long).to_pylist()
        merged = [pa.array(map(self._merge_one, long_words), pa.list_(pa.int32()))]
        merged_indexes = [np.flatnonzero(is_long)]

        word_indexes = np.flatnonzero(~is_long)
        ids = ids[~is_long.repeat(sizes)]
        sizes = sizes[word_indexes]
        while len(word_indexes):
            offsets = sizes_to_offsets(sizes)
            ranks = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ranks[offsets[1:] - 1] = -1
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            sort_keys = (ranks << 32 | np.arange(len(ids))).view(np.uint64)
            best_keys = np.minimum.reduceat(sort_keys, offsets[:-1]).view(np.int64)
            has_merge = best_keys >= 0
            keep_mask = has_merge.repeat(sizes)
            merged.append(
                to_list_array(sizes[~has_merge], ids[~keep_mask].astype(np.int32))
            )
            merged_indexes.append(word_indexes[~has_merge])
            rank, pos = np.divmod(best_keys[has_merge], 2**32)
            ids[pos], keep_mask[pos + 1] = self._merged_ids[rank], False
            ids = ids[keep_mask]
            sizes = sizes[has_merge] - 1
            word_indexes = word_indexes[has_merge]
        return pa.concat_arrays(merged).take(np.concatenate(merged_indexes).argsort())

    def spellings(self) -> list[str | None]:
        """Return the tokens indexed by id, as hex-encoded bytes if ``decodes_to_bytes`` is set."""
        tokens_by_id = [None] * (max(self._ids.values()) + 1)
        for token, token_id in self._ids.items():
            token_bytes = (
                token.encode() if token in self.special_ids else self._bytes_of(token)
            )
            tokens_by_id[token_id] = (
                token_bytes.hex() if self.decodes_to_bytes else token
            )
        return tokens_by_id

    def _is_plain(self, text: str) -> bool:
        return (
            self._cuts_plain_words
            and is_fast_path_eligible(text)
            and not self._special.search(text)
        )

    def _words_of(self, text: str) -> list[str]:
        segments = enumerate(self._special.split(text))
        return list(
            chain(
                *([segment] if i % 2 else self._cut(segment) for i, segment in segments)
            )
        )

    def _cut(self, text: str) -> list[str]:
        normalised = self._normalizer.normalize_str(text) if self._normalizer else text
        pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalised)
        return [self._bytes_of(pre_token).decode() for pre_token, _ in pre_tokens]

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._to_bytes).encode("latin-1")

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a long word in O(n log n) using a heap. Removed ids are marked -1."""
        ids = [*ids, -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_pair_key(pos: int) -> int:
            return ids[pos] << 32 | ids[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := get_pair_key(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(ids) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair_key(pos) == pair:
                ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id >= 0]


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _require_supported(spec: dict, steps: list[dict]) -> None:
    model = spec["model"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    options += [token[flag] for token in spec["added_tokens"] for flag in flags]
    step_types = {
        (steps or [{}])[-1].get("type"),
        *(s["type"] for s in _get_stage_steps(spec["decoder"])),
    }
    if model["type"] != "BPE" or step_types != {"ByteLevel"} or any(options):
        raise ValueError(
            "Only byte-level BPE with plain merges and special tokens is supported"
        )


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a tokenizer file.

    Printable, non-space bytes map to themselves, and the rest to code points from U+0100 upward.
    """
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]
