"""Row-wise maths on ``array<double>`` columns."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.batches import to_arrow, to_matrix
from tapeloom.functions.numeric import as_column, safe_divide


def literal_array(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal. Unlike ``lit``, this sends the values to the JVM in one call regardless of length."""
    return F.from_json(
        F.lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def count_below(
    edges: Sequence[float] | np.ndarray, value: Column | str, inclusive: bool = False
) -> Column:
    """Count the edges below ``value``, or at or below it if ``inclusive``. Return null for null input."""
    value = as_column(value)
    edges_below = F.filter(
        literal_array(edges), lambda edge: edge <= value if inclusive else edge < value
    )
    return F.when(value.isNotNull(), F.size(edges_below))


def is_nonempty_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-empty and all its elements are finite.

    Relies on NaN sorting highest, and on ``array_contains`` returning null for a miss if the array contains a null.
    """
    return ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)


def vector_sum(
    vector: Column | str, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum the elements after applying ``transform`` to each."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + transform(x))


def norm(vector: Column | str, order: float = 2) -> Column:
    """Compute the Minkowski norm of the given order, which may be infinite."""
    if order == 1:
        return vector_sum(vector, F.abs)
    if order == 2:
        return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    if order == math.inf:
        return F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.pow(vector_sum(vector, lambda x: F.pow(F.abs(x), float(order))), 1 / order)


def distance(left: Column | str, right: Column | str, order: float = 2) -> Column:
    """Compute the Minkowski distance between two vectors."""
    return norm(F.zip_with(left, right, lambda a, b: a - b), order)


def squared_distance(left: str, right: str, n_dims: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns, unrolled to stay in whole-stage codegen."""
    diffs = [f"(`{left}`[{axis}] - `{right}`[{axis}])" for axis in range(n_dims)]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def _combine_with_scalar(
    vector: Column | str, scalar: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with a scalar computed once per row; a lambda would recompute it per element."""
    return F.zip_with(vector, F.array_repeat(scalar, F.size(vector)), combine)


def normalize(vector: Column | str, order: float = 2) -> Column:
    """Scale the vector to unit norm. A zero vector is returned unchanged."""
    return _combine_with_scalar(
        vector, norm(vector, order), lambda x, vector_norm: safe_divide(x, vector_norm)
    )


def _shifted_exp(vector: Column | str) -> Column:
    return _combine_with_scalar(
        vector, F.array_max(vector), lambda x, max_value: F.exp(x - max_value)
    )


def log_sum_exp(vector: Column | str) -> Column:
    """Compute the log of the sum of exponentials, avoiding overflow."""
    return F.array_max(vector) + F.log(vector_sum(_shifted_exp(vector)))


def softmax(vector: Column | str) -> Column:
    """Exponentiate the elements and normalize them to sum to 1, avoiding overflow."""
    return normalize(_shifted_exp(vector), 1)


def log_softmax(vector: Column | str) -> Column:
    """Compute the log of :func:`softmax`, avoiding underflow."""
    return _combine_with_scalar(
        vector, log_sum_exp(vector), lambda x, log_normalizer: x - log_normalizer
    )


def binarize(vector: Column | str, threshold: float = 0.0) -> Column:
    """Map each element to 1 if it exceeds the threshold and 0 otherwise."""
    return F.transform(vector, lambda x: (x > threshold).cast("int"))


def monomials(vector: str, n_dims: int, degrees: Sequence[int] = (2,)) -> Column:
    """Generate all polynomial features of the given degrees, ordered by degree and then by element index."""
    products = [
        " * ".join(f"`{vector}`[{index}]" for index in indices)
        for degree in degrees
        for indices in combinations_with_replacement(range(n_dims), degree)
    ]
    return F.expr(f"array({', '.join(products)})")


def arg_max(vector: Column | str) -> Column:
    """Return the zero-based index of the largest element, taking the first on ties."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def dot(
    vector: str, weights: Sequence[float] | np.ndarray, centre: np.ndarray | None = None
) -> Column:
    """Compute the dot product of ``vector - centre`` with constant weights, unrolled to stay in whole-stage codegen."""
    centre = np.zeros(len(weights)) if centre is None else centre
    terms = [
        f"(`{vector}`[{index}] - ({float(offset)!r}D)) * ({float(weight)!r}D)"
        for index, (weight, offset) in enumerate(zip(weights, centre, strict=True))
    ]
    return F.expr(" + ".join(terms))


def project(
    vector: str, directions: np.ndarray, centre: np.ndarray | None = None
) -> Column:
    """Project ``vector - centre`` onto each row of ``directions``."""
    return F.array(*[dot(vector, direction, centre) for direction in directions]).cast(
        "array<double>"
    )


def map_vectors(
    vector: Column | str,
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str = "array<double>",
) -> Column:
    """Apply a NumPy function to batches of vectors, for transforms too large to unroll into an expression."""

    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_arrow(func(to_matrix(vectors)))

    return F.arrow_udf(transform_batch, return_type)(as_column(vector))
