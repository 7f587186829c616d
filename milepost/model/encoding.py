"""Index encoding of categorical text features using lookup tables.

MLlib's ``StringIndexer`` collects every distinct value on a single node. Here the category
mappings stay in a DataFrame, so they cover every value at any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.model.features import NUMERIC_FEATURES, TEXT_FEATURES
from milepost.operators.counts import COUNT_COLUMN, rank_all_groups
from milepost.operators.joins import Lookup, fits_broadcast
from milepost.operators.modes import count_text_values
from milepost.sources.workspace import materialize

# Rarer categories have higher indexes, so unseen categories get the highest index of all.
UNSEEN_INDEX = 2**31 - 1


def category_indexes(
    features_df: DataFrame,
    text_features: Sequence[str] = TEXT_FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Index each text feature's values from 0 by descending frequency, breaking ties by value.

    If ``by`` is given, each group is indexed separately, still in a single pass.
    """
    frequencies_df = count_text_values(features_df, text_features, by)
    ranked_df = rank_all_groups(
        frequencies_df, ["column_value"], by=[*by, "column_name"]
    )
    index = (col("rank_no") - 1).alias("category_index")
    return ranked_df.select(*by, "column_name", "column_value", COUNT_COLUMN, index)


def build_feature_vectors(features_df: DataFrame) -> DataFrame:
    """Fit an encoding on the input and return each row's id, severity and ``features`` array."""
    features_df = materialize(features_df)
    encoding = CategoryEncoding.learn(features_df)
    elements_sql = ", ".join(f"double({name})" for name in encoding.slots)
    return encoding.with_indexes(features_df).selectExpr(
        "id", "severity", f"array({elements_sql}) features"
    )


@dataclass(frozen=True)
class CategoryEncoding:
    """Stored or materialized ``category_indexes``, with one lookup per text feature."""

    indexes: DataFrame
    dictionaries: dict[str, Lookup]

    @classmethod
    def learn(
        cls, train_df: DataFrame, text_features: Sequence[str] = TEXT_FEATURES
    ) -> Self:
        """Fit an encoding on the training rows."""
        return cls.of(
            materialize(category_indexes(train_df, text_features)), text_features
        )

    @classmethod
    def of(
        cls,
        indexes_df: DataFrame,
        text_features: Sequence[str],
        broadcast_all: bool = False,
    ) -> Self:
        """Build an encoding from existing indexes, choosing each lookup's join strategy by size.

        Set ``broadcast_all`` to skip size estimation when every lookup is known to be small enough.
        """
        broadcast_all = broadcast_all or fits_broadcast(indexes_df)

        def build_lookup(name: str) -> Lookup:
            lookup_df = indexes_df.where(f"column_name = '{name}'").selectExpr(
                f"column_value AS {name}", f"category_index AS {name}_index"
            )
            return Lookup(
                lookup_df, [name], is_small=broadcast_all or fits_broadcast(lookup_df)
            )

        return cls(indexes_df, {name: build_lookup(name) for name in text_features})

    @property
    def feature_names(self) -> list[str]:
        """The feature names in vector order: numeric features, then text features."""
        return [*NUMERIC_FEATURES, *self.dictionaries]

    @property
    def index_columns(self) -> list[str]:
        """The columns that ``with_indexes`` adds."""
        return [f"{name}_index" for name in self.dictionaries]

    @property
    def slots(self) -> list[str]:
        """The numeric input columns corresponding to ``feature_names``."""
        return [*NUMERIC_FEATURES, *self.index_columns]

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add an index column for each text feature, using ``UNSEEN_INDEX`` for unseen values."""
        for lookup in self.dictionaries.values():
            df = lookup.attach(df)
        return df.fillna(UNSEEN_INDEX, self.index_columns)
