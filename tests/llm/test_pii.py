"""Test PII detection against a pure Python reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from milepost.llm import queries
from milepost.llm.pii import BASE_RECOGNISERS, find_personal_data, mask_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(match)[::-1])
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, *recognisers):
    spans_df = find_personal_data(documents(spark, texts), *recognisers)
    return [spans for (spans,) in collect_rows(spans_df, "spans")]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(3)
    fragments = [
        *"@.. -+(_aé\n\U0001f697",
        "1",
        "255",
        "256",
        "007",
        "b.c",
        "a@b.c",
        "1.2.3.4",
        CARD_NUMBER,
    ]
    fragments += ["+49 30 1234567", "4111 1111 1111 1111"]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1_500)),
    ]


def test_base_spans_match_reference_regexes(spark, jumbles):
    actual = collect_spans(spark, jumbles, BASE_RECOGNISERS)
    assert {span.kind for spans in actual for span in spans} == set(RULES)
    for text, spans in zip(jumbles, actual):
        assert sorted((span.kind, span.start, span.end) for span in spans) == sorted(
            reference_spans(text)
        )


def test_masking_replaces_exactly_the_detected_spans(spark, jumbles):
    masked = collect_rows(mask_personal_data(documents(spark, jumbles)), "text")
    assert masked[0] == (None,)
    for text, spans, (masked_text,) in list(
        zip(jumbles, collect_spans(spark, jumbles), masked)
    )[1:]:
        masked_offsets = {
            offset for span in spans for offset in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for offset, char in enumerate(text) if offset not in masked_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", masked_text) == remaining_text


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "DE89370400440532013000": "[IBAN]",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "her SSN is 078-05-1120.": "her SSN is [SSN].",
        "part 078-05-1120": None,
        "SSN 000-05-1120": None,
        f"{CARD_NUMBER} 0529": "[PAN] 0529",
        "4111111111111112": None,
        "try (202) 555-0143": "try [TEL]",
        "order 202-555-0143": None,
        f"+1 (202) 555-0143 {CARD_NUMBER}": "[TEL] [PAN]",
        f"+1 (202) 555-0143 or {CARD_NUMBER}@mail.test": "[PHONE] or [EMAIL]",
    }
    masked = collect_rows(mask_personal_data(documents(spark, cases)), "text")
    assert masked == [(expected or text,) for text, expected in cases.items()]


def test_context_adjusts_base_score_without_dropping_span(spark):
    actual = collect_spans(spark, ["Server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"])
    assert [span.score for (span,) in actual] == [1.0, 0.75, 0.55]


def test_masking_handles_very_long_tokens_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1",
        "x@" + "a." * 100_000,
        "é a@b.c " * 20_000,
    ]
    masked = collect_rows(mask_personal_data(documents(spark, texts)), "text")
    assert masked == list(zip([*texts[:2], "[EMAIL].", "é [EMAIL] " * 20_000]))


def test_personal_data_query_counts_and_hashes_base_spans(spark, medium_dir):
    texts = dict(
        collect_rows(queries.read_documents(spark, medium_dir), "doc_id", "text")
    )
    rows = queries.personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, serialised_spans in rows:
        spans = reference_spans(texts[doc_id])
        base_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [sum(span[0] == kind for span in spans) for kind in RULES]
        assert digest == hashlib.sha256(
            base_spans.encode()
        ).hexdigest() and serialised_spans.startswith(base_spans)
