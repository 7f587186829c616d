"""Finding and masking personal data with Spark's own functions, without any shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
nearby raise or lower their score. Positions count code points from 0, and ends are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from milepost.llm.columns import evaluate_once, chunks, exclusive_scan, sanitize_text

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 32
_POSITIVE_CONTEXT_BOOST = 0.25
_NEGATIVE_CONTEXT_PENALTY = 0.2
# Context words suggesting that a number or address is not PII.
_NEGATIVE_CONTEXT_PATTERN = (
    "version|build|release|serial|order|invoice|isbn|sku|example|sample"
)

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric string passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_ip(match: Column) -> Column:
    return ~match.rlike(r"[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike(r"^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recogniser:
    """How one kind of personal data is found.

    Every match of ``pattern`` holds a match of ``hint``, which is quicker to look for. A confirmed
    match starts at ``score``, and gains if one of the ``cues`` stands near it. A ``fallback`` span
    counts only where no other span covers it.
    """

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    fallback: bool = False


_CARD_CONTEXT_PATTERN = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_CONTEXT_PATTERN = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)

# Lookbehinds and possessive quantifiers don't change the matches; they prevent quadratic time and
# stack overflow on very long tokens. Context never lowers these four scores below MIN_SCORE.
BASE_RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=isnotnull,
        score=0.9,
        cues="email|mail|contact|write|courriel|correo",
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        confirm=_is_ip,
        score=0.75,
        cues="ip|address|host|server|client|login",
    ),
    Recogniser(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card, 0.8, _CARD_CONTEXT_PATTERN
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        _is_phone,
        0.75,
        _PHONE_CONTEXT_PATTERN,
    ),
)

RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        hint="[A-Z][0-9]{2}",
        confirm=_is_iban,
        score=0.9,
        cues="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    # SSNs have no checksum, so a context word is required to reach MIN_SCORE.
    Recogniser(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-",
        confirm=_is_ssn,
        score=0.4,
        cues="ssn|social security|taxpayer",
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recogniser(
        kind="pan",
        pattern=r"\b[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        hint="[0-9]{4}",
        confirm=_is_card,
        score=0.6,
        cues=_CARD_CONTEXT_PATTERN,
        fallback=True,
    ),
    # A North American phone number that has no country code or is adjacent to other digits.
    Recogniser(
        kind="tel",
        pattern=r"(?<![\w.-])(?:\+1 )?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        hint="[.-][0-9]{4}",
        confirm=_is_phone,
        score=0.55,
        cues=_PHONE_CONTEXT_PATTERN,
        fallback=True,
    ),
)


def detect_pii_spans(
    text: str | Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (``start``, ``end``, ``kind``, ``score``) in a text, ordered by start.

    Matches of each kind are leftmost and non-overlapping, and substrings of a rejected match are
    not retried. Spans of different kinds may overlap. Null text has no spans.
    """

    def find_spans(sanitized: Column) -> Column:
        candidates = concat(
            *(
                _find_candidate_spans(sanitized, recogniser)
                for recogniser in recognisers
            )
        )
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    fallback_kinds = [
        recogniser.kind for recogniser in recognisers if recogniser.fallback
    ]
    return _drop_covered_spans(
        evaluate_once(sanitize_text(text), find_spans), fallback_kinds
    )


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column by applying ``detect_pii_spans`` to ``text``."""
    return docs.withColumn("spans", detect_pii_spans("text", recognisers, min_score))


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are masked in full. Other text is unchanged, and nulls are preserved.
    """

    def mask_spans(spans: Column) -> Column:
        segments = evaluate_once(
            sanitize_text("text"), lambda text: _build_masked_segments(text, spans)
        )
        return when(size(spans) > 0, array_join(segments, "")).otherwise(col("text"))

    return docs.withColumn(
        "text",
        evaluate_once(detect_pii_spans("text", recognisers, min_score), mask_spans),
    )


def _find_candidate_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return one span per match. Spark exposes no match offsets, so they are summed from lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(offset: Column, i: Column) -> Column:
            start = offset + length(gaps[i])
            score = _score_with_context(recogniser, gaps[i], gaps[i + 1])
            return struct(
                start.alias("start"),
                (start + length(matches[i])).alias("end"),
                lit(recogniser.kind).alias("kind"),
                when(recogniser.confirm(matches[i]), score).alias("score"),
            )

        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(exclusive_scan(strides, lambda acc, x: acc + x), build_span)

    matches = regexp_extract_all(text, lit(recogniser.pattern), 0)
    matches_and_gaps = array(matches, split(text, recogniser.pattern))
    spans = evaluate_once(
        matches_and_gaps, lambda parts: build_spans(parts[0], parts[1])
    )
    return when(text.rlike(recogniser.hint), spans).otherwise(array().cast(_SPANS_TYPE))


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    width = _CONTEXT_CHARACTERS
    context = concat_ws(
        " ", substring(before, -width, width), substring(after, 1, width)
    )

    def in_context(pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    score = (
        recogniser.score
        + _POSITIVE_CONTEXT_BOOST * in_context(recogniser.cues)
        - _NEGATIVE_CONTEXT_PENALTY * in_context(_NEGATIVE_CONTEXT_PATTERN)
    )
    return F.round(least(score, lit(1.0)), 2)


def _max_preceding_ends(spans: Column) -> Column:
    """For each span in a sorted array, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda acc, x: greatest(acc, x))


def _drop_covered_spans(spans: Column, fallback_kinds: Sequence[str]) -> Column:
    def sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            span["kind"].isin(fallback_kinds),
            span.alias("it"),
        )

    def null_if_covered(span: Column, max_prev_end: Column) -> Column:
        return when(
            ~span["kind"].isin(fallback_kinds) | (span["end"] > max_prev_end), span
        )

    sorted_spans = sort_array(transform(spans, sort_key))["it"]
    nullable_spans = evaluate_once(
        sorted_spans,
        lambda arr: zip_with(arr, _max_preceding_ends(arr), null_if_covered),
    )
    return F.filter(nullable_spans, lambda span: span.isNotNull())


def _build_masked_segments(text: Column, spans: Column) -> Column:
    """Return one segment per span (preceding text plus placeholder), then the trailing text."""

    def gap_before(span: Column, max_prev_end: Column) -> Column:
        placeholder = when(
            span["end"] > max_prev_end, format_string("[%s]", upper(span["kind"]))
        )
        end = greatest(max_prev_end, span["start"])
        return struct(
            max_prev_end.alias("start"), end.alias("end"), placeholder.alias("mark")
        )

    def render_chunk(gaps: Column) -> Column:
        # Spark scans the string to reach an offset, so extract each chunk's substring first.
        chunk_start = gaps[0]["start"]
        chunk_end = element_at(gaps, -1)["end"]

        def render_segment(chunk: Column, gap: Column) -> Column:
            gap_text = chunk.substr(
                gap["start"] - chunk_start + 1, gap["end"] - gap["start"]
            )
            return concat(gap_text, gap["mark"])

        chunk_text = text.substr(chunk_start + 1, chunk_end - chunk_start)
        return evaluate_once(
            chunk_text,
            lambda chunk: transform(gaps, lambda gap: render_segment(chunk, gap)),
        )

    gaps = zip_with(spans, _max_preceding_ends(spans), gap_before)
    trailing_text = substr(text, array_max(spans["end"]) + 1)
    return concat(
        flatten(transform(evaluate_once(gaps, chunks), render_chunk)),
        array(trailing_text),
    )
