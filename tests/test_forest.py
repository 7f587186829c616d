"""Tests for random forest training, persistence, prediction and evaluation metrics."""

import math
import random

import pytest

from milepost.model.encoding import UNSEEN_INDEX, CategoryEncoding
from milepost.model.features import extract_features, build_model_features
from tests.records import make_accidents_table
from tests.support import collect_rows

OUTCOMES_SCHEMA = (
    "is_training boolean, severity int, predicted_severity int, accident_count long"
)


def build_features_df(spark, *overrides):
    return extract_features(make_accidents_table(spark, *overrides))


def dictionary(encoding, column):
    return dict(collect_rows(encoding.dictionaries[column].rows))


def test_nulls_in_non_feature_columns_can_be_allowed(spark):
    accidents_df = make_accidents_table(
        spark, {}, {"street": None}, {"side": None}, {"severity": None}
    )
    assert collect_rows(build_model_features(accidents_df), "id") == [("A-0",)]
    assert collect_rows(build_model_features(accidents_df, also_required=[]), "id") == [
        ("A-0",),
        ("A-1",),
    ]


def test_categories_are_ordered_by_frequency_then_alphabetically(spark):
    features_df = build_features_df(
        spark, *({"source": name} for name in ["b", "b", "c", "a", ""])
    )
    assert dictionary(CategoryEncoding.learn(features_df), "source") == {
        "b": 0,
        "": 1,
        "a": 2,
        "c": 3,
    }


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_indexes_are_unchanged_when_dictionaries_exceed_broadcast_limit(spark):
    train_df = build_features_df(spark, {"side": "L"}, {"side": "R"}, {"side": "R"})
    test_df = build_features_df(
        spark, {"side": "L"}, {"side": "R"}, {"side": "?"}, {"side": None}
    )
    encoded_df = (
        CategoryEncoding.learn(train_df, ["side"]).with_indexes(test_df).orderBy("id")
    )
    assert [row.side_index for row in encoded_df.collect()] == [
        1,
        0,
        UNSEEN_INDEX,
        UNSEEN_INDEX,
    ]
