"""Queries that prepare features and train, evaluate and apply the severity model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.cleaning import FillValues, clean
from milepost.model import encoding, experiments, features
from milepost.model.evaluation import class_scores, confusion
from milepost.model.forest import ForestSettings
from milepost.model.predictor import SeverityPredictor
from milepost.model.registry import ModelRegistry
from milepost.plans.upkeep import latest_deliveries, new_accidents
from milepost.queries.sql_parts import cleaned_sql, nan_to_null_sql
from milepost.queries.times import TIMED_SQL
from milepost.queries.upkeep import LATEST_DELIVERIES_SQL, upsert_accidents
from milepost.schema import CLEAN_COLUMNS, ROAD_FLAGS
from milepost.sources.tables import read_accidents, read_feed, write_table
from milepost.sources.workspace import unique_path

log = logging.getLogger(__name__)

_GAPS_SQL = ", ".join(
    f"if({nan_to_null_sql(name)} IS NULL, '{name}', NULL)"
    for name in sorted(CLEAN_COLUMNS)
)

# Cleaned accidents with their time fields and the list of their missing columns.
_INSPECTED_SQL = f"""
    SELECT *, concat_ws(',', {_GAPS_SQL}) AS missing_columns
    FROM ({cleaned_sql(f"({TIMED_SQL})")})"""

_EACH_TEXT_FEATURE_SQL = """UNPIVOT (column_value FOR column_name IN (
    source, side, wind_direction, weather_condition, sunrise_sunset, state, timezone))"""

_IS_TRAINING_SQL = "('0x' || md5('2000:' || id)[:8])::BIGINT % 100 < 70"


def _load_cleaned_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_accidents(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 31 features of each complete, cleaned accident with a valid duration."""
    return features.build_model_features(_load_cleaned_accidents(spark, data_dir))


MODEL_FEATURES_SQL = f"""
    SELECT id, severity, source, tmc, distance_mi::FLOAT AS distance_mi, side, state, timezone,
        temperature_f::FLOAT AS temperature_f, humidity_pct::FLOAT AS humidity_pct,
        pressure_in::FLOAT AS pressure_in, visibility_mi::FLOAT AS visibility_mi,
        wind_direction, weather_condition, {", ".join(ROAD_FLAGS)}, sunrise_sunset,
        hour, month, year, day_of_week, day_of_month
    FROM ({_INSPECTED_SQL}) WHERE missing_columns = '' AND duration_hr >= 0"""


def unusable_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accidents excluded from the severity model, with the reason for each."""
    return features.find_excluded_accidents(_load_cleaned_accidents(spark, data_dir))


UNUSABLE_ACCIDENTS_SQL = f"""
    SELECT id,
        CASE WHEN duration_hr IS NULL THEN 'no_duration'
            WHEN duration_hr < 0 THEN 'negative_duration'
            WHEN missing_columns <> '' THEN 'incomplete' END AS reason,
        missing_columns
    FROM ({_INSPECTED_SQL}) WHERE reason IS NOT NULL"""


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the values of the seven categorical features to indexes, most frequent first."""
    return encoding.category_indexes(model_features(spark, data_dir))


CATEGORY_INDEXES_SQL = f"""
    SELECT column_name, column_value, count(*) AS accident_count,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1)::INT
            AS category_index
    FROM ({MODEL_FEATURES_SQL}) {_EACH_TEXT_FEATURE_SQL}
    GROUP BY column_name, column_value"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed categories absent from the training set, which signal a need to retrain."""
    accidents_df = read_accidents(spark, data_dir)
    fill_values = FillValues.standard(accidents_df)
    features_df = features.build_model_features(clean(accidents_df, fill_values))
    feed_df = clean(latest_deliveries(read_feed(spark, data_dir)), fill_values)
    return features.find_unseen_categories(
        feed_df, features_df.where(features.is_training_row())
    )


UNSEEN_CATEGORIES_SQL = f"""
    WITH delivered AS (FROM ({cleaned_sql(f"({LATEST_DELIVERIES_SQL})")}) {_EACH_TEXT_FEATURE_SQL}),
    trained AS (FROM ({MODEL_FEATURES_SQL}) {_EACH_TEXT_FEATURE_SQL} WHERE {_IS_TRAINING_SQL})
    SELECT column_name, column_value, count(*) AS accident_count
    FROM delivered ANTI JOIN trained USING (column_name, column_value) GROUP BY ALL"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 31 features of each usable accident into a numeric array."""
    return encoding.build_feature_vectors(model_features(spark, data_dir))


def _category_indexes_sql(*columns: str) -> str:
    return ", ".join(
        f"(SELECT category_index FROM known WHERE column_name = '{name}' AND column_value = {name})"
        for name in columns
    )


FEATURE_VECTORS_SQL = f"""
    WITH known AS MATERIALIZED ({CATEGORY_INDEXES_SQL})
    SELECT id, severity,
        [tmc, distance_mi, temperature_f, humidity_pct, pressure_in, visibility_mi]
        || [{", ".join(ROAD_FLAGS)}]::DOUBLE[]
        || [hour, month, year, day_of_week, day_of_month,
            {_category_indexes_sql("source", "side", "wind_direction", "weather_condition")},
            {_category_indexes_sql("sunrise_sunset", "state", "timezone")}]::DOUBLE[] AS features
    FROM ({MODEL_FEATURES_SQL})"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accidents to a roughly 70/30 train/test split that is reproducible on any cluster."""
    split_label = when(features.is_training_row(), "train").otherwise("test")
    return read_accidents(spark, data_dir).select("id", split_label.alias("split_side"))


TRAIN_TEST_SPLIT_SQL = f"""
    SELECT id, if({_IS_TRAINING_SQL}, 'train', 'test') AS split_side FROM accidents"""


def evaluate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for the lookup baseline the forest should outperform."""
    metrics_df = experiments.evaluate_lookup_baseline(
        _load_cleaned_accidents(spark, data_dir)
    )
    return metrics_df.select("test_rows", "accuracy", "weighted_f1")


EVALUATE_BASELINE_SQL = f"""
    WITH usable AS MATERIALIZED (
        SELECT *, {_IS_TRAINING_SQL} AS trains FROM ({MODEL_FEATURES_SQL})),
    rule AS (
        SELECT state, tmc, severity AS usual FROM usable WHERE trains GROUP BY state, tmc, severity
        QUALIFY row_number() OVER (PARTITION BY state, tmc ORDER BY count(*) DESC, severity) = 1),
    majority AS (
        SELECT severity FROM usable WHERE trains
        GROUP BY severity ORDER BY count(*) DESC, severity LIMIT 1),
    tested AS (
        SELECT severity, coalesce(usual, (FROM majority)) AS guess
        FROM usable LEFT JOIN rule USING (state, tmc) WHERE NOT trains),
    levels AS (
        SELECT severity, count(*) AS n, sum((severity = guess)::INT) AS hits,
            (SELECT count(*) FROM tested others WHERE others.guess = tested.severity) AS guessed
        FROM tested GROUP BY severity)
    SELECT coalesce(sum(n), 0)::BIGINT AS test_rows, sum(hits) / sum(n) AS accuracy,
        sum(n * 2 * hits / (n + guessed)) / sum(n) AS weighted_f1
    FROM levels"""


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on about 70% of the usable accidents and evaluate it on the rest."""
    return experiments.evaluate_holdout(_load_cleaned_accidents(spark, data_dir))


def severity_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics, since overall metrics hide performance on rare severities."""
    return class_scores(
        experiments.compute_holdout_outcomes(_load_cleaned_accidents(spark, data_dir))
    )


def balanced_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics using balanced class weights to improve recall on rare classes."""
    settings = ForestSettings(balanced=True)
    return class_scores(
        experiments.compute_holdout_outcomes(
            _load_cleaned_accidents(spark, data_dir), settings
        )
    )


def severity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, showing whether the forest over- or underpredicts severity."""
    return confusion(
        experiments.compute_holdout_outcomes(_load_cleaned_accidents(spark, data_dir))
    )


def severity_model_one_state(
    spark: SparkSession, data_dir: str, state: str = "CA"
) -> DataFrame:
    """Train and evaluate the forest on a single state's accidents."""
    # Cleaning a record only uses data from its own state, so it is safe to filter first.
    state_df = read_accidents(spark, data_dir).where(col("state") == state)
    return experiments.evaluate_single_state(clean(state_df), state)


def severity_models_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a forest for every state with enough data."""
    return experiments.evaluate_per_state(_load_cleaned_accidents(spark, data_dir))


def severity_model_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation: train on earlier years and evaluate on the latest."""
    return experiments.evaluate_latest_year(_load_cleaned_accidents(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth by cross-validation, then evaluate the best model on the holdout set."""
    return experiments.tune_depth(_load_cleaned_accidents(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 31 features by their importance in the random forest."""
    return experiments.rank_feature_importances(
        _load_cleaned_accidents(spark, data_dir)
    )


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity and class probabilities for every accident in the holdout set."""
    return experiments.predict_holdout(_load_cleaned_accidents(spark, data_dir))


def train_forest(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save the model, and list the depth and size of each of its trees."""
    predictor = SeverityPredictor.train(read_accidents(spark, data_dir))
    model_path = model_path or unique_path(spark, "model")
    predictor.save(spark, model_path)
    log.info("Saved the model in %s", model_path)
    return predictor.forest.describe_trees(spark)


def score_new_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then write its predictions for the new accidents."""
    accidents_df = read_accidents(spark, data_dir)
    model_path = unique_path(spark, "model")
    SeverityPredictor.train(accidents_df).save(spark, model_path)
    new_accidents_df = new_accidents(read_feed(spark, data_dir), accidents_df)
    predictions_df = SeverityPredictor.load(spark, model_path).score(new_accidents_df)
    return write_table(predictions_df, unique_path(spark, "predictions"))


def retrain_and_promote(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Retrain after upserting the feed, and promote the better of the current and new models."""
    registry = ModelRegistry(spark, registry_path or unique_path(spark, "models"))
    if not registry.current():
        registry.promote(
            registry.add(SeverityPredictor.train(read_accidents(spark, data_dir)))
        )
    return registry.retrain(upsert_accidents(spark, data_dir)).drop("accuracy")
