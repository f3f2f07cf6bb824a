"""Linear algebra and kernel functions for vectors stored as numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    exp,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from statloom.functions import ColumnOrName

Kernel = Callable[[ColumnOrName, ColumnOrName], Column]


def element_sum(
    vector: ColumnOrName, transform: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``transform`` to each element and sum the results in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + transform(x.cast("double")))


def add(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute a + b element-wise."""
    return zip_with(a, b, lambda x, y: x.cast("double") + y)


def subtract(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute a - b element-wise."""
    return zip_with(a, b, lambda x, y: x.cast("double") - y)


def scale(vector: ColumnOrName, factor: float | Column) -> Column:
    """Multiply the vector by a scalar, which is evaluated once per row rather than once per element."""
    return zip_with(
        vector,
        array_repeat(lit(factor), size(vector)),
        lambda x, c: x.cast("double") * c,
    )


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the dot product, which is also the linear kernel."""
    return element_sum(zip_with(a, b, lambda x, y: x.cast("double") * y))


def norm(vector: ColumnOrName, p: float = 2) -> Column:
    """Compute the p-norm. ``p=0`` counts non-zero elements and ``p=math.inf`` returns the maximum absolute value."""
    if p == 0:
        return element_sum(vector, lambda x: (x != 0).cast("double"))
    if p == 1:
        return element_sum(vector, F.abs)
    if p == 2:
        return sqrt(element_sum(vector, lambda x: x * x))
    if p == math.inf:
        return greatest(
            array_max(vector).cast("double"), -array_min(vector).cast("double")
        )
    return element_sum(vector, lambda x: F.abs(x) ** p) ** (1 / p)


def normalize(vector: ColumnOrName, p: float = 2) -> Column:
    """Scale the vector to unit norm. The elements of a zero vector become null."""
    return scale(vector, try_divide(lit(1.0), norm(vector, p)))


def distance(a: ColumnOrName, b: ColumnOrName, p: float = 2) -> Column:
    """Compute the p-norm of a - b."""
    return norm(subtract(a, b), p)


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance."""
    return element_sum(subtract(a, b), lambda x: x * x)


def cosine(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the cosine similarity, returning null if either vector is zero."""
    return try_divide(dot(a, b), norm(a) * norm(b))


def polynomial_kernel(degree: int = 2, offset: float = 1.0) -> Kernel:
    """Return the polynomial kernel (dot(a, b) + offset) ** degree."""
    return lambda a, b: (dot(a, b) + offset) ** degree


def rbf_kernel(gamma: float) -> Kernel:
    """Return the radial basis function (RBF) kernel exp(-gamma * |a - b| ** 2)."""
    return lambda a, b: exp(-gamma * squared_distance(a, b))


def kernel_distance(a: ColumnOrName, b: ColumnOrName, kernel: Kernel) -> Column:
    """Compute the squared distance between the vectors in the kernel's feature space."""
    return kernel(a, a) - 2 * kernel(a, b) + kernel(b, b)
