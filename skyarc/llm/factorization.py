"""A factorization machine (Rendle, 2010) over feature sets, with distributed training.

Each feature has a weight and a short vector of latent *factors*. The log-odds of a set sum its feature weights and
the inner products of the factors of every feature pair. The pairwise term is computed in linear time.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each round, every shard of the examples
updates a local copy of the parameters with AdaGrad, and the copies are averaged. Examples are never collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.batches import get_offsets
from skyarc.plans.staging import stage

_STEPS_PER_ROUND = 256
_INIT_SCALE = 0.1
# A set's emphasis contributes roughly linearly up to this L2 norm and saturates beyond it.
_EMPHASIS_SATURATION = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: ``factors`` per feature, ``rounds``, examples per shard and AdaGrad settings.

    An example whose predicted probability is within ``tolerance`` of its label contributes no loss gradient.
    Otherwise the many easy examples would keep lowering the bias until no rare feature could outweigh it.
    """

    factors: int = 8
    rounds: int = 4
    shard_examples: int = 8192
    step: float = 0.5
    penalty: float = 1e-4
    tolerance: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A factorization machine for binary classification of feature sets.

    ``parameters`` has one row per feature (its weight followed by its factors) and a final row for the bias.

    A feature's value is the sum of two terms, neither of which grows with the set size: a uniform term, and a term
    weighted by ``emphasis``, which keeps an informative feature from being diluted by thousands of others.
    """

    emphasis: np.ndarray
    parameters: np.ndarray

    def values(
        self, feature_sets: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO form: set indices, feature indices and values."""
        sizes = np.diff(get_offsets(feature_sets))
        set_ids = np.repeat(np.arange(len(feature_sets)), sizes)
        feature_ids = feature_sets.flatten().to_numpy()
        emphasis = self.emphasis[feature_ids]
        norms = np.sqrt(
            np.bincount(set_ids, emphasis**2, len(feature_sets))
            + _EMPHASIS_SATURATION**2
        )
        return (
            set_ids,
            feature_ids,
            sizes[set_ids] ** -0.5 + 2 * emphasis / norms[set_ids],
        )

    def probabilities(self, feature_sets: pa.ListArray) -> np.ndarray:
        """Predict each set's probability of label 1. Each result is bitwise independent of the rest of the batch."""
        set_ids, feature_ids, values = self.values(feature_sets)
        sum_by_set = partial(np.bincount, set_ids, minlength=len(feature_sets))
        weights, *factors = self.parameters.T
        log_odds = weights[-1] + sum_by_set(values * weights[feature_ids])
        for factor in factors:
            factor_terms = values * factor[feature_ids]
            log_odds += (
                sum_by_set(factor_terms) ** 2 - sum_by_set(factor_terms**2)
            ) / 2
        return _sigmoid(log_odds)

    def gradient(
        self, feature_sets: pa.ListArray, labels: np.ndarray, tolerance: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``parameters`` rows a mini-batch uses, and their summed log loss gradients."""
        set_ids, feature_ids, values = self.values(feature_sets)
        rows, columns = np.unique(feature_ids, return_inverse=True)
        x = np.zeros((len(feature_sets), len(rows)))
        x[set_ids, columns] = values
        x_squared = x * x
        weights = self.parameters[rows, 0]
        factors = self.parameters[rows, 1:]
        factor_sums = x @ factors
        interactions = (
            (factor_sums**2).sum(axis=1) - x_squared @ (factors**2).sum(axis=1)
        ) / 2
        errors = _sigmoid(self.parameters[-1, 0] + x @ weights + interactions) - labels
        errors -= errors.clip(-tolerance, tolerance)

        gradients = np.zeros((len(rows) + 1, self.parameters.shape[1]))
        gradients[:, 0] = np.append(errors @ x, errors.sum())
        gradients[:-1, 1:] = (
            x.T @ (errors[:, None] * factor_sums)
            - (errors @ x_squared)[:, None] * factors
        )
        return np.append(rows, len(self.emphasis)), gradients


def fit_factorization_machine(
    examples: DataFrame,
    num_examples: int,
    feature_scores: np.ndarray,
    prior: float,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model to ``num_examples`` rows of ``features`` (distinct zero-based indices) and ``label``.

    The bias is initialised to the log-odds ``prior``. Each feature's emphasis is the absolute value of its entry in
    ``feature_scores``, and its initial weight is half that entry. Examples are sharded and sorted by content hash, so
    the result does not depend on the input's partitioning or order.
    """
    shape = (len(feature_scores) + 1, training.factors + 1)
    parameters = np.random.default_rng(training.seed).normal(0, _INIT_SCALE, shape)
    parameters[-1] = 0
    parameters[:, 0] = np.append(feature_scores / 2, prior)
    model = FactorizationMachine(np.abs(feature_scores), parameters)
    if not num_examples:
        return model

    num_shards = -(-num_examples // training.shard_examples)
    row_hash = F.xxhash64(F.lit(training.seed), "features", "label")
    sharded = examples.repartitionById(
        num_shards, F.pmod(row_hash, F.lit(num_shards)).cast("int")
    ).sortWithinPartitions(row_hash)
    sharded = stage(sharded.select("features", "label")).frame
    batch_size = -(-num_examples // (num_shards * _STEPS_PER_ROUND))
    parameter_columns = [f"parameter_{column}" for column in range(shape[1])]
    schema = ", ".join(
        ["row bigint", *(f"{name} double" for name in parameter_columns)]
    )
    for _ in range(training.rounds):
        shard_parameters = sharded.mapInArrow(
            partial(
                _train_on_shard,
                model,
                training,
                batch_size,
                ["row", *parameter_columns],
            ),
            schema,
        )
        means = (
            shard_parameters.groupBy("row")
            .agg(*map(F.avg, parameter_columns))
            .toArrow()
            .sort_by("row")
            .drop_columns("row")
        )
        model = replace(model, parameters=np.column_stack(means.columns))
    return model


def _train_on_shard(
    start: FactorizationMachine,
    training: TrainingConfig,
    batch_size: int,
    names: list[str],
    shard: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one AdaGrad epoch over a shard and yield its updated parameters, or nothing if the shard is empty."""
    model = replace(start, parameters=start.parameters.copy())
    parameters = model.parameters
    squared_gradient_sum = np.full(start.parameters.shape, 0.1)
    num_examples = 0
    for examples in shard:
        num_examples += len(examples)
        for offset in range(0, len(examples), batch_size):
            feature_sets, labels = examples.slice(offset, batch_size).columns
            rows, gradients = model.gradient(
                feature_sets, labels.to_numpy(), training.tolerance
            )
            gradients[:-1] += training.penalty * parameters[rows[:-1]]
            squared_gradient_sum[rows] += gradients**2
            parameters[rows] -= (
                training.step * gradients / np.sqrt(squared_gradient_sum[rows])
            )
    if num_examples:
        yield pa.record_batch([np.arange(len(parameters)), *parameters.T], names)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
