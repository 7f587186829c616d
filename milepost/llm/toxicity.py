"""Score text toxicity by matching clauses against a weighted grammar.

A clause's rate is the sum of its abusive terms' weights, each scaled by the grammar. A text is
toxic if any clause is, with probability 1 - exp(-sum of rates). Training on labels extends the
built-in lexicon and fits the term weights; the grammar is fixed. A term is a word, or a stem such
as ``idiot*`` that matches its inflected forms, including those unseen in training.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    transform,
)

from milepost.llm.blocks import (
    CodePointBuffer,
    SpanHasher,
    to_list_array,
    concat_ranges,
    find_true_runs,
    make_text_udf,
)
from milepost.llm.columns import evaluate_once, sanitize_text
from milepost.llm.grammar import (
    END_MARKS,
    QUOTE_MARKS,
    WORD_CLASSES,
    Symbol,
    build_clause_grammar,
)
from milepost.llm.sampling import sample_labelled_examples
from milepost.sources.tables import create_small_table, write_table
from milepost.sources.workspace import materialize

SAMPLE_ROWS = 50_000
TOXICITY_THRESHOLD = 0.5
SUFFIX_WILDCARD = "*"

_MAX_TERM_LETTERS = 64
_LEARNED_STEM_LETTERS = (5, 7)
_BUILT_IN_WEIGHT = 1.5
_MIN_WEIGHT = 0.2
# This cap keeps a single negated or reported insult below TOXICITY_THRESHOLD.
_MAX_WEIGHT = 4.0
# Pseudo-count that smooths each term towards its prior: its built-in weight, or zero.
_PRIOR_EXPOSURE = 0.5
_EM_ITERATIONS = 300

_CLAUSES_TYPE = "array<struct<start: int, end: int, score: double>>"
_MODEL_SCHEMA = "term string, weight double"


def built_in_weights() -> dict[str, float]:
    """Return the default weights for the built-in insults and verbs of violence."""
    terms = f"{WORD_CLASSES[Symbol.INSULT]} {WORD_CLASSES[Symbol.VIOLENCE]}".split()
    return dict.fromkeys(terms, _BUILT_IN_WEIGHT)


@dataclass(frozen=True)
class _Matches:
    """One entry per abusive term occurrence: text index, clause span, term and scale factor."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    exposure: np.ndarray


class ToxicityScorer:
    """A grammar-based scorer with one weight per term. Terms are sequences of lowercase letters.

    A term is an insult unless the grammar assigns it another class. A trailing ``SUFFIX_WILDCARD``
    marks it as a stem. A word with no exact match falls back to the longest matching stem.
    """

    def __init__(self, weights: Mapping[str, float] | None = None):
        self.weights = built_in_weights() if weights is None else dict(weights)
        term_classes = (
            dict.fromkeys(self.weights, Symbol.INSULT) | _build_word_class_lookup()
        )
        buffer = CodePointBuffer(
            [term.removesuffix(SUFFIX_WILDCARD) for term in term_classes]
        )
        starts = buffer.offsets[:-1]
        ends = buffer.offsets[1:] - 1
        hashes = SpanHasher(buffer.codes)(starts, ends)
        is_stem = np.array([term.endswith(SUFFIX_WILDCARD) for term in term_classes])
        self._terms = pd.Index(np.where(is_stem, ~hashes, hashes))
        self._stem_letters = np.unique((ends - starts)[is_stem])[::-1]
        self._symbols = np.array([*term_classes.values(), Symbol.WORD], np.int8)
        self._rates = np.array([self.weights.get(term, 0.0) for term in term_classes])
        self._grammar = build_clause_grammar()

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> Self:
        """Fit the scorer on at most ``sample_rows`` documents labelled 1 (toxic) or 0.

        All terms associated with the sample's toxic documents are fitted jointly, so a word that
        only co-occurs with insults gets no weight. ``labels`` has ``doc_id`` and ``label``; nulls
        are ignored. If there are no labelled documents, the built-in weights are kept.
        """
        examples = docs.select("doc_id", sanitize_text("text").alias("example"))
        sample = materialize(sample_labelled_examples(examples, labels, sample_rows))
        prior = dict.fromkeys(_rank_candidate_terms(sample), 0.0) | built_in_weights()
        exposures_udf = make_text_udf(
            cls(prior)._exposures, "array<struct<term: long, exposure: double>>"
        )
        exposures = materialize(
            sample.select("doc_id", "label", inline(exposures_udf("example")))
        )
        total_exposures = (
            exposures.groupBy("term").agg(F.sum("exposure").alias("exposure")).toArrow()
        )
        toxic_exposures = exposures.where("label = 1").toArrow()
        weights = _fit_weights(
            np.array([*prior.values()]), total_exposures, toxic_exposures
        )
        return cls(
            {
                term: weight
                for term, weight in zip(prior, weights)
                if weight >= _MIN_WEIGHT
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scorer from the term weights written by ``save``."""
        return cls(
            dict(sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a table of ``term`` and ``weight`` to a new directory."""
        write_table(
            create_small_table(spark, list(self.weights.items()), _MODEL_SCHEMA), path
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``clauses``, the matched spans with their scores, and the document-level ``score``.

        Offsets are in code points, zero-based and end-exclusive. Null, empty and unmatched texts
        score 0. Non-toxic text around a toxic clause does not lower the score.
        """
        non_toxic_prob = aggregate(
            "clauses", lit(1.0), lambda acc, clause: acc * (1 - clause["score"])
        )
        docs_with_clauses = docs.withColumn(
            "clauses", make_text_udf(self._clauses, _CLAUSES_TYPE)("text")
        )
        return docs_with_clauses.withColumn("score", 1 - non_toxic_prob)

    def _clauses(self, texts: pa.Array) -> pa.Array:
        matches = self._match(texts)
        first_idx, rates = _sum_by_text_and_key(
            matches.text, matches.start, self._rates[matches.term] * matches.exposure
        )
        bounds = [
            bound[first_idx].astype(np.int32) for bound in (matches.start, matches.end)
        ]
        scores = -np.expm1(-rates)
        clauses = pa.StructArray.from_arrays(
            [*bounds, scores], ["start", "end", "score"]
        )
        return to_list_array(
            np.bincount(matches.text[first_idx], minlength=len(texts)), clauses
        )

    def _exposures(self, texts: pa.Array) -> pa.Array:
        matches = self._match(texts)
        first_idx, sums = _sum_by_text_and_key(
            matches.text, matches.term, matches.exposure
        )
        exposures = pa.StructArray.from_arrays(
            [matches.term[first_idx], sums], ["term", "exposure"]
        )
        return to_list_array(
            np.bincount(matches.text[first_idx], minlength=len(texts)), exposures
        )

    def _match(self, texts: pa.Array) -> _Matches:
        """Run the grammar on clauses that contain an insult or a verb of violence."""
        buffer = CodePointBuffer(pc.utf8_lower(texts).to_pylist())
        starts, ends = find_true_runs(buffer.passing(np.strings.isalpha))
        term_idx = self._look_up(SpanHasher(buffer.codes), starts, ends)
        char_symbols = np.full(len(buffer.codes), -1, np.int8)
        char_symbols[buffer.among(END_MARKS)] = Symbol.END
        char_symbols[buffer.among(QUOTE_MARKS)] = Symbol.QUOTE
        char_symbols[starts] = self._symbols[term_idx]
        token_offsets = np.flatnonzero(char_symbols >= 0)
        symbols = char_symbols[token_offsets]

        clause_bounds = np.flatnonzero(np.concatenate([[True], symbols == Symbol.END]))
        trigger_idx = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        clause_idx = np.unique(clause_bounds.searchsorted(trigger_idx, "right") - 1)
        token_idx = concat_ranges(
            clause_bounds[clause_idx], np.diff(clause_bounds)[clause_idx]
        )
        outputs, weights = self._grammar.run(symbols[token_idx])

        abuse_idx = np.flatnonzero(outputs == Symbol.ABUSE)
        next_clause = clause_bounds.searchsorted(token_idx[abuse_idx], "right")
        first_token = clause_bounds[next_clause - 1]
        last_token = clause_bounds[next_clause] - 1
        text_idx = buffer.text_at(token_offsets[first_token])
        return _Matches(
            text=text_idx,
            start=token_offsets[first_token] - buffer.offsets[text_idx],
            end=token_offsets[last_token] - buffer.offsets[text_idx],
            term=term_idx[starts.searchsorted(token_offsets[token_idx[abuse_idx]])],
            exposure=weights[abuse_idx] * weights[token_idx.searchsorted(last_token)],
        )

    def _look_up(
        self, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's term index, or -1 if no term matches."""
        term_idx = self._terms.get_indexer(hasher(starts, ends))
        for stem_length in self._stem_letters:
            unmatched = np.flatnonzero((term_idx < 0) & (ends - starts >= stem_length))
            term_idx[unmatched] = self._terms.get_indexer(
                ~hasher(starts[unmatched], starts[unmatched] + stem_length)
            )
        return term_idx


def _build_word_class_lookup() -> dict[str, Symbol]:
    return {
        word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
    }


def _sum_by_text_and_key(
    text_idx: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first index and the sum of values for each (text, key) group, in sorted order."""
    _, first_idx, group_idx = np.unique(
        text_idx << 32 | keys, return_index=True, return_inverse=True
    )
    return first_idx, np.bincount(group_idx, values).astype(float)


def _rank_candidate_terms(sample: DataFrame) -> list[str]:
    """Return new terms whose documents are toxic well above the base rate, by significance."""
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    distinct_words = array_distinct(
        regexp_extract_all(lower("example"), lit(r"\p{L}+"), 0)
    )
    term_counts = (
        sample.select(
            explode(evaluate_once(distinct_words, _with_stems)).alias("term"), "label"
        )
        .where(F.length("term") <= _MAX_TERM_LETTERS)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), count("*").alias("documents"))
    )
    toxic_count = col("toxic")
    doc_count = col("documents")
    candidates = term_counts.where(
        (toxic_count >= 2) & (toxic_count / doc_count > (1 + 2 * base_rate) / 3)
    )
    significance = (toxic_count - base_rate * doc_count) / sqrt(doc_count)
    specificity_order = (
        col("term").endswith(SUFFIX_WILDCARD),
        F.length("term").desc(),
        "term",
    )
    ranked_terms = (
        candidates.orderBy(significance.desc(), *specificity_order)
        .select("term")
        .toArrow()
    )
    built_in_terms = _build_word_class_lookup()
    return [
        term
        for term in _drop_overlapping_terms(ranked_terms["term"].to_pylist())
        if term not in built_in_terms
    ]


def _with_stems(words: Column) -> Column:
    def extract_stems(stem_length: int) -> Column:
        eligible_words = F.filter(words, lambda word: F.length(word) >= stem_length)
        return transform(
            eligible_words,
            lambda word: concat(word.substr(1, stem_length), lit(SUFFIX_WILDCARD)),
        )

    return concat(
        words, array_distinct(concat(*map(extract_stems, _LEARNED_STEM_LETTERS)))
    )


def _drop_overlapping_terms(ranked_terms: Iterable[str]) -> list[str]:
    """Drop terms that match a word already covered by a higher-ranked term. A stem therefore
    replaces its inflected forms only if it is more significant than each form individually.
    """
    selected_terms, excluded_stems = {}, set()
    for term in ranked_terms:
        word = term.removesuffix(SUFFIX_WILDCARD)
        stems = {
            word[:length] + SUFFIX_WILDCARD
            for length in _LEARNED_STEM_LETTERS
            if length <= len(word)
        }
        if term not in excluded_stems and selected_terms.keys().isdisjoint(stems):
            selected_terms[term] = None
            excluded_stems |= stems
    return list(selected_terms)


def _fit_weights(
    prior: np.ndarray, total_exposures: pa.Table, toxic_exposures: pa.Table
) -> list[float]:
    """Fit term weights by expectation maximisation. The E-step attributes each toxic document to
    its terms in proportion to their rates. The M-step sets each weight to the term's expected count
    per unit of exposure across all documents."""
    term_idx = toxic_exposures["term"].to_numpy()
    exposures = toxic_exposures["exposure"].to_numpy()
    doc_idx = np.unique(toxic_exposures["doc_id"].to_numpy(), return_inverse=True)[1]
    exposure_by_term = np.bincount(
        total_exposures["term"].to_numpy(),
        total_exposures["exposure"].to_numpy(),
        len(prior),
    )
    weights = np.ones(len(prior))
    for _ in range(_EM_ITERATIONS):
        rates = weights[term_idx] * exposures
        expected_counts = np.bincount(
            term_idx,
            rates / -np.expm1(-np.bincount(doc_idx, rates))[doc_idx],
            len(prior),
        )
        weights = (expected_counts + prior * _PRIOR_EXPOSURE) / (
            exposure_by_term + _PRIOR_EXPOSURE
        )
    return weights.clip(max=_MAX_WEIGHT).round(4).tolist()
