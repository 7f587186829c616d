"""Test the clause grammar and learned toxic terms. All insults and threats are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from milepost.llm.grammar import Symbol, build_clause_grammar, build_transducers
from milepost.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer, built_in_weights
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, labels, prose
from tests.support import collect_rows

FAKE_TOXIC_WORDS = ["blorf", "snägg", "quux"]


def collect_scores(spark, texts, scorer=None):
    scored_df = (scorer or ToxicityScorer()).score(documents(spark, texts))
    return [score for (score,) in collect_rows(scored_df, "score")]


def sometimes_rude(seed):
    words = prose(seed).split()
    rng = random.Random(seed)
    for insult in rng.choices(FAKE_TOXIC_WORDS, k=2 * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_composed_transducer_matches_sequential_application():
    symbols = np.random.default_rng(1).integers(Symbol.ABUSE, size=20_000)
    outputs, weights = symbols, 1.0
    for transducer in build_transducers():
        outputs, step_weights = transducer.run(outputs)
        weights = weights * step_weights
    composed_outputs, composed_weights = build_clause_grammar().run(symbols)
    assert (composed_outputs == outputs).all() and np.allclose(
        composed_weights, weights
    )


def test_toxicity_depends_on_clause_context(spark):
    expected = {
        "You are an IDIOT.": True,
        "Stupid, that is what you are": True,
        "You are not an idiot.": False,
        "You aren't stupid": False,
        "That is not true. Idiot, you!": True,
        "A neighbour said you are an idiot.": False,
        "I said you are an idiot.": True,
        'The note read "you idiot" in red': False,
        "What a stupid mistake": False,
        "I will kill you": True,
        "I'll hurt you": True,
        "Kill yourself": True,
        "I will never hurt you": False,
        "We will kill the process": False,
        "Frost can kill your plants": False,
        "Du bist ein Trottel": True,
        "Du bist kein Trottel": False,
    }
    predictions = [
        score >= TOXICITY_THRESHOLD for score in collect_scores(spark, expected)
    ]
    assert dict(zip(expected, predictions)) == expected


def test_locates_clause_in_long_text_without_diluting_score(spark):
    text = f"İ \U0001f697 {prose(1, 200_000)}. You total idiot! {prose(2)}"
    short_doc, long_doc = (
        ToxicityScorer().score(documents(spark, ["You total idiot", text])).collect()
    )
    (clause,) = long_doc.clauses
    assert text[clause.start : clause.end] == "You total idiot"
    assert long_doc.score == short_doc.score > collect_scores(spark, ["You idiot"])[0]


def test_texts_without_a_match_score_zero(spark):
    assert set(collect_scores(spark, EDGE_CASE_TEXTS)) == {0.0}


def test_fit_learns_new_toxic_terms_but_not_co_occurring_words(spark):
    duplicates = ["blorf and quux beside a bystander"] * 30
    toxic_labels = [int(seed % 5 == 0) for seed in range(400)] + [1] * 30
    docs = documents(spark, [*map(sometimes_rude, range(400)), *duplicates])
    scorer = ToxicityScorer.fit(docs, labels(spark, toxic_labels))
    assert set(scorer.weights) - set(built_in_weights()) == set(FAKE_TOXIC_WORDS)

    held_out_seeds = range(1_000, 1_200)
    texts = [*map(sometimes_rude, held_out_seeds), "you are not a blorf"]
    predictions = [
        score >= TOXICITY_THRESHOLD for score in collect_scores(spark, texts, scorer)
    ]
    assert predictions == [*(seed % 5 == 0 for seed in held_out_seeds), False]


def test_fit_learns_all_predictive_terms_regardless_of_rank(spark):
    frequent_terms = [
        "zq" + "".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)
    ]
    toxic_texts = [f"you {insult}" for insult in frequent_terms * 3 + ["blorf"] * 2]
    docs = documents(spark, toxic_texts + ["you are kind"] * 2_000)
    scorer = ToxicityScorer.fit(
        docs, labels(spark, [1] * len(toxic_texts) + [0] * 2_000)
    )
    assert collect_scores(spark, ["you blorf"], scorer)[0] >= TOXICITY_THRESHOLD
    assert set(scorer.weights) - set(built_in_weights()) == {*frequent_terms, "blorf"}


def test_fit_drops_benign_built_in_term_but_keeps_defaults_without_labels(spark):
    docs = documents(spark, ["the jerk of the lift"] * 50)
    assert "jerk" not in ToxicityScorer.fit(docs, labels(spark, [0] * 50)).weights
    unlabelled_scorer = ToxicityScorer.fit(docs, labels(spark, [None]))
    assert unlabelled_scorer.weights == pytest.approx(built_in_weights())


def test_term_lookup_prefers_exact_match_then_longest_stem(spark):
    scorer = ToxicityScorer({"blo*": 1.0, "blorf*": 2.0, "blorf": 3.0, "blossom": 0.0})
    expected_weights = {
        "blob": 1,
        "blo": 1,
        "blorfish": 2,
        "blorf": 3,
        "blossom": 0,
        "bl": 0,
        "ablorf": 0,
    }
    scores = collect_scores(spark, [f"you {word}" for word in expected_weights], scorer)
    assert scores == pytest.approx(
        [1 - np.exp(-weight) for weight in expected_weights.values()]
    )


def test_fit_learns_stem_from_inflections_seen_only_once(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "lmnrst"]
    toxic_texts = [
        f"{prose(seed)} you grümp{suffix}" for seed, suffix in enumerate(suffixes)
    ]
    docs = documents(spark, [*toxic_texts, *map(prose, range(100, 300))])
    scorer = ToxicityScorer.fit(docs, labels(spark, [1] * len(toxic_texts) + [0] * 200))
    assert set(scorer.weights) - set(built_in_weights()) == {"grümp*"}
    scores = collect_scores(
        spark, ["You grümpkins", "You are no grümpkin", "You grümbler"], scorer
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True, False, False]


@pytest.mark.parametrize("weights", [{"snägg": 0.75, "blorf*": 2.0}, {}])
def test_save_and_load_preserves_term_weights(spark, tmp_path, weights):
    ToxicityScorer(weights).save(spark, f"{tmp_path}/terms")
    assert ToxicityScorer.load(spark, f"{tmp_path}/terms").weights == weights
