"""A factorisation machine (Rendle, 2010) for binary classification, trained on Spark.

Each feature has a linear weight and a latent factor vector. The interaction between two features
is the dot product of their factors. The sum over all pairs is half of (square of the sum - sum of
the squares), so scoring a row is linear in its number of features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from milepost.llm.blocks import to_list_array, sizes_to_offsets, concat_ranges
from milepost.sources.workspace import materialize

SPARSE_ROW = "struct<features: array<int>, values: array<float>>"

_INIT_SCALE = 0.01
_INITIAL_SQUARED_GRADIENT = 1e-4


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. In each pass, every task runs ``steps`` AdaGrad steps on a shard
    of about ``shard_rows`` rows, then the parameters are averaged (McDonald et al., 2010).
    """

    rank: int = 8
    passes: int = 3
    steps: int = 80
    batch_rows: int = 48
    shard_rows: int = 2500
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 1


@dataclass(frozen=True)
class SparseRows:
    """Non-empty sparse rows, stored as row sizes and flattened feature indices and values."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Array) -> Self:
        """Build sparse rows from an Arrow array of type ``SPARSE_ROW``."""
        features, values = rows.flatten()
        arrays = (
            pc.list_value_length(features),
            pc.list_flatten(features),
            pc.list_flatten(values),
        )
        return cls(*(array.to_numpy() for array in arrays))

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array of type ``SPARSE_ROW``."""
        columns = self.features.astype(np.int32), self.values.astype(np.float32)
        list_arrays = [to_list_array(self.sizes, column) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index."""
        entry_idx = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return type(self)(
            self.sizes[indices], self.features[entry_idx], self.values[entry_idx]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one parameter row per feature: the linear weight, then the latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        num_features: int,
        training: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Minimise log loss on a DataFrame of ``doc_id``, ``label`` and ``row`` (``SPARSE_ROW``).

        Feature indices must be below ``num_features``. Empty input gives a model that predicts 0.5.
        """
        shape = (num_features, 1 + training.rank)
        df = materialize(df)
        num_shards = math.ceil(df.count() / training.shard_rows)
        if not num_shards:
            return cls(np.zeros(shape, np.float32))
        shards = materialize(
            df.repartitionById(num_shards, pmod(F.hash("doc_id"), lit(num_shards)))
        )
        initial_params = np.random.default_rng(training.seed).normal(
            0, _INIT_SCALE, shape
        )
        model = cls(initial_params.astype(np.float32))
        for pass_idx in range(training.passes):
            train = partial(model._train_shard, training, pass_idx)
            results = shards.mapInArrow(train, "parameters binary").collect()
            shard_params = [
                np.frombuffer(row.parameters, np.float32) for row in results
            ]
            model = cls((sum(shard_params) / len(shard_params)).reshape(shape))
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss, with the same shape as the parameters."""
        probabilities, terms, sums = self._forward(rows)
        logit_grads = sums.repeat(rows.sizes, axis=0) - terms
        logit_grads[:, 0] = 1
        errors = ((probabilities - labels) / len(labels)).repeat(
            rows.sizes
        ) * rows.values
        num_features = len(self.parameters)
        return np.column_stack(
            [
                np.bincount(rows.features, errors * grad, num_features)
                for grad in logit_grads.T
            ]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = sizes_to_offsets(rows.sizes)[:-1]
        terms = self.parameters.take(rows.features, axis=0) * rows.values[
            :, None
        ].astype(float)
        sums = np.add.reduceat(terms, offsets)
        sum_squares = np.add.reduceat(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets
        )
        logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums

    def _train_shard(
        self,
        training: TrainingSettings,
        pass_idx: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (shard_batches := list(batches)):
            return
        shard = pa.Table.from_batches(shard_batches).sort_by("doc_id")
        rows = SparseRows.from_arrow(shard["row"])
        labels = shard["label"].to_numpy()
        rng = np.random.default_rng([training.seed, pass_idx])
        parameters = self.parameters.copy()
        squared_grad_sum = np.full_like(parameters, _INITIAL_SQUARED_GRADIENT)
        learning_rate = training.learning_rate / (1 + pass_idx)
        for indices in rng.integers(
            len(labels), size=(training.steps, training.batch_rows)
        ):
            grad = type(self)(parameters).gradient(rows.take(indices), labels[indices])
            grad = grad.astype(np.float32) + training.weight_decay * parameters
            squared_grad_sum += grad**2
            parameters -= learning_rate * grad / np.sqrt(squared_grad_sum)
        yield pa.record_batch({"parameters": [parameters.tobytes()]})
