"""Test the lexicon against a dict and the BPE codec against the ``tokenizers`` package."""

import os
import random
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.bpe import BpeCodec
from milepost.llm.lexicon import Lexicon, compile_lexicon
from milepost.llm.plain_words import FAST_PATH_CODE_POINTS
from milepost.llm.vocabulary import Vocabulary
from milepost.sources.tables import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_rows

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 'LL we'd ''s !'s o'clock I'M 2024 ½",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "a" * 5_001,
    prose(1, 5_000).replace(" ", "").replace(".", ""),
    "नमस्ते Ᲊ \U00011f04 ǅ ﬁ",
    *(
        prose(seed, 300, lang)
        for seed, lang in enumerate(["north", "south", "east"] * 5)
    ),
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path(WORD_ENDS))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_ENDS))


def assert_encodings_match(vocabulary, tokenizer, texts):
    actual = (
        vocabulary.merge(vocabulary.words(pa.array(texts)).flatten())
        .flatten()
        .to_pylist()
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual == [token_id for encoding in expected for token_id in encoding.ids]


short_words = st.text("abé", max_size=4)


@settings(max_examples=200)
@given(
    st.dictionaries(short_words, st.lists(st.integers(0, 3), max_size=3)),
    st.lists(short_words),
)
def test_lexicon_lookup_matches_dict(entries, extra_words):
    queries = [*extra_words, *entries]
    is_known, ids = Lexicon(compile_lexicon(entries)).look_up(
        pa.array(queries, pa.string())
    )
    assert is_known.tolist() == [word in entries for word in queries]
    assert ids.to_pylist() == [entries[word] for word in queries if word in entries]


def test_common_suffixes_share_arcs():
    suffixes = {"ing": 100, "ed": 101}
    entries = {
        f"{char}alk{suffix}": [ord(char), token_id]
        for char in "btw"
        for suffix, token_id in suffixes.items()
    }
    num_arcs = compile_lexicon(entries)[1]
    assert num_arcs == len("btw") + len("alk") + len("ing") + len("ed") + 1


def test_fast_path_characters_match_reference_tokenizer(vocabulary, tokenizer):
    blocks = [
        [*map(chr, range(first, last + 1))]
        for first, last in FAST_PATH_CODE_POINTS.values()
    ]
    single_char_cases = [f"a{char}a !{char}!" for block in blocks for char in block]
    assert_encodings_match(
        vocabulary,
        tokenizer,
        [" ".join(batch) for batch in batched(single_char_cases, 500)],
    )
    rng = random.Random(1)
    chars = [char for block in blocks if len(block) < 3_000 for char in block]
    symbol_heavy_chars = [char for char in chars if not char.isalnum()] + list(
        "aeAoκи"
    ) * 50
    mixed_texts = [
        "".join(rng.choices(pool, k=2_000)) for pool in [chars, symbol_heavy_chars] * 20
    ]
    assert_encodings_match(vocabulary, tokenizer, mixed_texts)


@settings(max_examples=200)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("' sStrelvmḍ́Σ")))
def test_arbitrary_text_encoding_matches_reference_tokenizer(
    vocabulary, tokenizer, text
):
    assert_encodings_match(vocabulary, tokenizer, [text])


@pytest.mark.parametrize(
    ("name", "size"), [(WORD_ENDS, 100_000), (WORD_ENDS, 0), (BYTES, 200)]
)
def test_encode_and_decode_match_reference_for_any_lexicon_size(spark, name, size):
    docs = documents(spark, TEXTS)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    codec = BpeCodec.compile(docs, tokenizer_path(name), lexicon_words=size)
    for _, text, ids, decoded in codec.decode(codec.encode(docs)).collect():
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name != BYTES or decoded == (text or "")


def test_decode_skips_invalid_token_ids(spark):
    codec = BpeCodec.compile(documents(spark, []), tokenizer_path(BYTES))
    token_id_lists = [None, [], [64, None, -1, 10**6, 65], [127]]
    decoded = codec.decode(
        create_small_table(spark, list(zip(token_id_lists)), "token_ids array<int>")
    )
    assert collect_rows(decoded, "decoded") == [("",), ("",), ("ab",), ("�",)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    dropout_tokenizer = Tokenizer.from_file(tokenizer_path(BYTES))
    dropout_tokenizer.model.dropout = 0.1
    dropout_tokenizer.save(f"{tmp_path}/tokenizer.json")
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        Vocabulary(f"{tmp_path}/tokenizer.json")
