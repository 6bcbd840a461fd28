"""Multiclass classifiers: Gaussian discriminant analysis and ensembles of binary logistic regression models."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import ordinal_encode
from tapeloom.functions.vectors import map_vectors
from tapeloom.ml.glm import Derivatives, fit_linear_models, log_loss
from tapeloom.ml.passes import (
    CachedMatrix,
    Moments,
    moments_by,
    squared_mahalanobis,
    vector_of,
    fit_whitening,
)
from tapeloom.operators.reshape import distinct_levels

MAX_CLASSES = 64

# The exhaustive output code for this many classes has 2,047 bits, and each additional class doubles its length.
MAX_FULL_CODE_CLASSES = 12


def _best_class(
    features: Sequence[str],
    classes: Sequence[str],
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> Column:
    """Return the highest-scoring class, or null if there are no classes. Ties go to the first class."""
    if not classes:
        return F.lit(None).cast("string")
    best_idx = map_vectors(
        vector_of(features),
        lambda rows: score_fn(rows).argmax(axis=1).astype(np.int32),
        "int",
    )
    return F.get(F.lit(list(classes)), best_idx)


@dataclass(frozen=True)
class Discriminants:
    """Per-class moments, shared by the nearest centroid, linear and quadratic classifiers to avoid extra passes."""

    features: Sequence[str]
    classes: Mapping[str, Moments]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label_col: str
    ) -> Discriminants:
        """Compute the moments of each class in a single pass."""
        return cls(features, moments_by(train_df, vector_of(features), label_col))

    def nearest_centroid(self) -> Column:
        """Predict the class with the nearest centroid."""
        return self._most_probable(
            dict.fromkeys(self.classes, np.eye(len(self.features))), priors=False
        )

    def linear(self) -> Column:
        """Predict using linear discriminant analysis (Gaussian classes with a pooled covariance)."""
        dof = sum(m.count - 1 for m in self.classes.values())
        pooled_covariance = sum(m.scatter for m in self.classes.values()) / max(dof, 1)
        return self._most_probable(dict.fromkeys(self.classes, pooled_covariance))

    def quadratic(self) -> Column:
        """Predict using quadratic discriminant analysis (Gaussian classes with separate covariances)."""
        return self._most_probable(
            {label: m.covariance(1) for label, m in self.classes.items() if m.count > 1}
        )

    def _most_probable(
        self, covariances: Mapping[str, np.ndarray], priors: bool = True
    ) -> Column:
        """Predict the most probable class, excluding classes with a singular covariance matrix."""
        whitenings = {
            label: factors
            for label, cov in covariances.items()
            if (factors := fit_whitening(cov))
        }

        def compute_log_posterior(rows: np.ndarray, label: str) -> np.ndarray:
            (whitening, log_determinant), moments = (
                whitenings[label],
                self.classes[label],
            )
            squared_distances = squared_mahalanobis(rows, moments.mean, whitening)
            return (
                priors * math.log(moments.count)
                - (squared_distances + log_determinant) / 2
            )

        return _best_class(
            self.features,
            list(whitenings),
            lambda rows: np.transpose(
                [compute_log_posterior(rows, label) for label in whitenings]
            ),
        )


@dataclass(frozen=True)
class LogisticEnsemble:
    """An ensemble of binary logistic models, each coding the classes as positive (1), negative (-1) or ignored (0).

    The models for all three strategies are fitted together, so they share the same passes over the data.
    """

    features: Sequence[str]
    classes: Sequence[str]
    contests: Mapping[str, np.ndarray]
    coefficients: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        penalty: float = 1.0,
        random_bits: int | None = None,
    ) -> LogisticEnsemble:
        """Fit each distinct binary problem once, minimising log loss plus the L2 term ``penalty * ||w||^2 / 2``.

        The intercept is not penalised. The output code has one bit for every binary split of the classes, unless
        ``random_bits`` specifies a number of random splits to use instead.
        """
        classes = distinct_levels(train_df, label_col, MAX_CLASSES)
        if len(classes) < 2:
            return cls(features, classes, {}, {})
        one_hot = np.eye(len(classes))
        code_matrices = {
            "one_vs_rest": 2 * one_hot - 1,
            "one_vs_one": np.array(
                [positive - negative for positive, negative in combinations(one_hot, 2)]
            ),
            "by_code": _code_bits(len(classes), random_bits),
        }
        unique_splits, model_indices = np.unique(
            np.vstack(list(code_matrices.values())), axis=0, return_inverse=True
        )

        def compute_loss(
            encoded_labels: np.ndarray, margins: np.ndarray
        ) -> Derivatives:
            targets = unique_splits.T[encoded_labels[:, 0].astype(int)]
            return log_loss(targets > 0, margins, np.abs(targets))

        with CachedMatrix(
            train_df, vector_of([*features, ordinal_encode(label_col, classes)])
        ) as matrix:
            coefs = fit_linear_models(
                matrix,
                compute_loss,
                np.zeros((len(unique_splits), len(features) + 1)),
                penalty,
            )
        strategy_coefs = np.split(
            coefs[model_indices],
            np.cumsum([len(rows) for rows in code_matrices.values()])[:-1],
        )
        return cls(
            features,
            classes,
            code_matrices,
            dict(zip(code_matrices, strategy_coefs, strict=True)),
        )

    def predict(self, strategy: str) -> Column:
        """Predict by ``one_vs_rest`` (highest score), ``one_vs_one`` (most votes) or ``by_code`` (nearest codeword)."""

        def compute_scores(rows: np.ndarray) -> np.ndarray:
            if len(self.classes) == 1:
                return np.zeros((len(rows), 1))
            code_matrix = self.contests[strategy]
            coefs = self.coefficients[strategy]
            margins = rows @ coefs[:, 1:].T + coefs[:, 0]
            if strategy == "one_vs_one":
                # Unequal vote totals differ by at least 2 and the bounded confidence by less, so it only breaks ties.
                return (
                    np.where(margins >= 0, 1, -1) @ code_matrix
                    + np.arctan(margins @ code_matrix) / 2
                )
            return (
                margins
                if strategy == "one_vs_rest"
                else np.tanh(margins / 2) @ code_matrix
            )

        return _best_class(self.features, self.classes, compute_scores)


def _code_bits(n_classes: int, random_bits: int | None) -> np.ndarray:
    if random_bits:
        balanced_splits = np.tile(np.arange(n_classes) % 2 * 2.0 - 1, (random_bits, 1))
        return np.random.default_rng(0).permuted(balanced_splits, axis=1)
    if n_classes > MAX_FULL_CODE_CLASSES:
        raise ValueError(
            f"the full code of {n_classes} classes is too long to fit; choose a number of random_bits"
        )
    return (
        np.arange(1, 2 ** (n_classes - 1))[:, None] >> np.arange(n_classes) & 1
    ) * 2.0 - 1
