"""Training and evaluation experiments for the severity forest. Each takes cleaned accidents.

Features are staged once because training and evaluation read them several times, and they are
much narrower than the source records.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from milepost.functions.numbers import hash_bucket
from milepost.model.encoding import CategoryEncoding, category_indexes
from milepost.model.evaluation import (
    forest_outcomes,
    lookup_rule_outcomes,
    overall_scores,
    predicted_outcomes,
)
from milepost.model.features import (
    ONE_STATE_TEXT_FEATURES,
    SPLIT_SEED,
    is_training_row,
    build_model_features,
    build_split_features,
)
from milepost.model.forest import (
    STANDARD_FOREST,
    ForestSettings,
    SeverityForest,
    census_of,
    fit_forest,
    fit_forests,
    severity_levels,
)
from milepost.model.staging import staged_features
from milepost.operators.counts import COUNT_COLUMN, AggregatedCounts, count_by
from milepost.operators.joins import fits_broadcast
from milepost.session import map_concurrently
from milepost.sources.tables import create_small_table, write_table
from milepost.sources.workspace import unique_path, materialize, scratch_folder, staged

_ONE_STATE_FOREST = ForestSettings(text_features=ONE_STATE_TEXT_FEATURES)
_NUM_STATE_PARTITIONS = 32
_MAX_QUEUED_STATES = 256


def fit_on_training_rows(
    cleaned_df: DataFrame, settings: ForestSettings = STANDARD_FOREST
) -> SeverityForest:
    """Fit a forest on the training split."""
    with staged_features(
        build_model_features(cleaned_df).where(is_training_row())
    ) as train_df:
        return fit_forest(train_df, settings)


def compute_holdout_outcomes(
    cleaned_df: DataFrame, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Train on about 70% of the usable accidents and count prediction outcomes on the rest."""
    with staged_features(build_split_features(cleaned_df)) as features_df:
        return _train_and_test(features_df, settings)


def evaluate_holdout(
    cleaned_df: DataFrame, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    """Run the prediction job and return one row of metrics for ``compute_holdout_outcomes``."""
    return overall_scores(compute_holdout_outcomes(cleaned_df, settings))


def predict_holdout(cleaned_df: DataFrame) -> DataFrame:
    """Return the actual severity, predicted severity and class probabilities of each test row."""
    with staged_features(build_split_features(cleaned_df)) as features_df:
        predictions_df = fit_forest(features_df.where("is_training")).predict(
            features_df.where("NOT is_training")
        )
        output_df = predictions_df.select(
            "id", "severity", "predicted_severity", "probabilities"
        )
        return write_table(
            output_df, unique_path(cleaned_df.sparkSession, "predictions")
        )


def evaluate_lookup_baseline(cleaned_df: DataFrame) -> DataFrame:
    """Evaluate a baseline that predicts the most frequent severity per state and TMC code."""
    return overall_scores(
        lookup_rule_outcomes(build_split_features(cleaned_df), ["state", "tmc"])
    )


def evaluate_single_state(cleaned_df: DataFrame, state: str) -> DataFrame:
    """Train and evaluate on one state's accidents, without the state and time zone features."""
    with staged_features(
        build_split_features(cleaned_df.where(col("state") == state))
    ) as features_df:
        outcomes_df = _train_and_test(features_df, _ONE_STATE_FOREST)
    return overall_scores(outcomes_df).select(lit(state).alias("state"), "*")


def evaluate_latest_year(cleaned_df: DataFrame) -> DataFrame:
    """Train on all earlier years and evaluate on the latest year, to mirror production use."""
    with staged_features(build_model_features(cleaned_df)) as features_df:
        test_year = lit(features_df.agg(F.max("year")).first()[0]).cast("int")
        outcomes_df = _train_and_test(
            features_df.withColumn("is_training", col("year") < test_year)
        )
    return overall_scores(outcomes_df).select(test_year.alias("test_year"), "*")


def evaluate_per_state(
    cleaned_df: DataFrame, min_training_rows: int = 1_000
) -> DataFrame:
    """Train and evaluate one forest per state that has enough training rows.

    The remaining states are reported without a model.

    Training is distributed, so a state may be of any size. Several states are trained
    concurrently, largest first, so that small states do not leave the cluster idle. Category
    indexes and row counts each take one pass over all states, and all outcomes go to one table.
    """
    spark = cleaned_df.sparkSession
    keyed_df = build_split_features(cleaned_df).withColumn(
        "folder", _state_partition_key(col("state"))
    )
    with (
        staged(
            keyed_df.hint("rebalance", "folder"), partition_by=["folder"]
        ) as features_df,
        scratch_folder(spark) as outcomes_path,
    ):
        class_counts_df = materialize(
            severity_levels(features_df, ["state", "is_training"])
        )
        levels = collect_list(struct("severity", COUNT_COLUMN, "most"))
        train_counts_df = count_by(
            AggregatedCounts(class_counts_df).where("is_training"),
            ["state"],
            levels=levels,
        )
        eligible_states_df = train_counts_df.where(
            col(COUNT_COLUMN) >= min_training_rows
        )
        indexes_df = materialize(
            category_indexes(
                features_df.where("is_training"), ONE_STATE_TEXT_FEATURES, by=["state"]
            )
        )
        broadcast_all = fits_broadcast(indexes_df)

        def write_state_outcomes(indexed_state: tuple[int, Row]) -> None:
            part_id, (state, _, state_levels) = indexed_state
            in_state = col("state") == state
            state_df = features_df.where(
                (col("folder") == _state_partition_key(lit(state))) & in_state
            )
            encoding = CategoryEncoding.of(
                indexes_df.where(in_state), ONE_STATE_TEXT_FEATURES, broadcast_all
            )
            train_stats = census_of(state_levels)
            forest = fit_forest(
                state_df.where("is_training"), encoding=encoding, census=train_stats
            )
            state_outcomes_df = predicted_outcomes(
                forest, state_df.where("NOT is_training")
            )
            state_outcomes_df.withColumn("state", lit(state)).write.parquet(
                f"{outcomes_path}/part={part_id}"
            )

        null_prediction = lit(None).cast("int").alias("predicted_severity")
        test_keys_df = eligible_states_df.select(
            "state", lit(False).alias("is_training")
        )
        remaining_df = class_counts_df.drop("most").join(
            test_keys_df, test_keys_df.columns, "left_anti"
        )
        unpredicted_df = remaining_df.select("*", null_prediction)
        unpredicted_df.write.parquet(f"{outcomes_path}/part=0")
        states = eligible_states_df.orderBy(desc(COUNT_COLUMN)).toLocalIterator()
        for batch in batched(enumerate(states, 1), _MAX_QUEUED_STATES):
            map_concurrently(spark, write_state_outcomes, batch)
        outcomes_df = spark.read.schema(unpredicted_df.schema).parquet(outcomes_path)
        scores_df = materialize(overall_scores(outcomes_df, ["state"]))

    has_model = col("train_rows") >= min_training_rows
    return scores_df.select(
        "state",
        "train_rows",
        "test_rows",
        has_model.alias("has_model"),
        when(has_model, col("weighted_f1")).alias("weighted_f1"),
        "majority_f1",
    )


def tune_depth(
    cleaned_df: DataFrame, depths: Sequence[int] = (4, 8, 16), num_folds: int = 3
) -> DataFrame:
    """Tune the forest's depth by cross-validation on the training split and test the best one.

    Returns each ``max_depth`` with its ``mean_f1`` across folds. Only the best depth (the smallest
    if tied) is refitted on the full training split and has a ``test_f1``.
    """
    with staged_features(build_split_features(cleaned_df)) as features_df:
        mean_f1 = _cross_validate(features_df.where("is_training"), depths, num_folds)
        best_depth = max(sorted(depths), key=lambda depth: mean_f1.get(depth) or 0)
        test_scores_df = overall_scores(
            _train_and_test(features_df, ForestSettings(depth=best_depth))
        )
    candidates = [
        struct(
            lit(depth).alias("max_depth"),
            "train_rows",
            lit(mean_f1.get(depth)).cast("double").alias("mean_f1"),
            lit(depth == best_depth).alias("is_best"),
            when(lit(depth == best_depth), col("weighted_f1")).alias("test_f1"),
        )
        for depth in depths
    ]
    return test_scores_df.select(inline(array(candidates)))


def rank_feature_importances(cleaned_df: DataFrame) -> DataFrame:
    """Fit a forest on the training split and rank its features by importance."""
    importances = fit_on_training_rows(cleaned_df).importances()
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked_features, 1)
    ]
    return create_small_table(
        cleaned_df.sparkSession, rows, "feature string, importance double, rank_no int"
    )


def _train_and_test(
    features_df: DataFrame, settings: ForestSettings = STANDARD_FOREST
) -> DataFrame:
    forest = fit_forest(features_df.where("is_training"), settings)
    return forest_outcomes(forest, features_df.where("NOT is_training"))


def _cross_validate(
    train_df: DataFrame, depths: Sequence[int], num_folds: int
) -> dict[int, float | None]:
    """Return the mean weighted F1 for each depth.

    The encoding is fitted once per fold, using only the other folds.
    """

    def compute_fold_outcomes(fold: int) -> list[DataFrame]:
        in_fold = hash_bucket("id", SPLIT_SEED + 1, num_folds) == fold
        forests = fit_forests(train_df.where(~in_fold), depths)
        validation_df = train_df.where(in_fold)
        return [
            forest_outcomes(forest, validation_df).withColumns(
                {"depth": lit(depth), "fold": lit(fold)}
            )
            for depth, forest in zip(depths, forests)
        ]

    fold_outcomes = map_concurrently(
        train_df.sparkSession, compute_fold_outcomes, range(num_folds)
    )
    outcomes_df = reduce(DataFrame.union, chain.from_iterable(fold_outcomes))
    scores_df = overall_scores(outcomes_df, ["depth", "fold"])
    return dict(scores_df.groupBy("depth").avg("weighted_f1").collect())


def _state_partition_key(state: Column) -> Column:
    """Hash a state to its staging partition, as the raw value may not be a safe directory name."""
    return pmod(F.hash(state), lit(_NUM_STATE_PARTITIONS))
