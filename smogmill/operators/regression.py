"""Per-group least-squares regression for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, try_divide, when


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    ridge: float = 0.0,
) -> DataFrame:
    """Regress ``target`` on an intercept and a few non-null features, per group.

    One aggregation yields the covariances, and the normal equations are solved in closed form,
    so no group is ever collected. Returns ``samples``, ``intercept``, ``slope_<feature>`` and
    ``rmse``. Collinear features give nulls, unless ``ridge`` is added to their variances.
    """
    columns = [*features, target]
    moments = df.groupBy(*keys).agg(
        count("*").alias("samples"),
        *(avg(name).alias(f"_mean_{name}") for name in columns),
        *(
            covar_pop(columns[i], columns[j]).alias(f"_cov_{i}_{j}")
            for i, j in combinations_with_replacement(range(len(columns)), 2)
        ),
    )

    def covariance(i: int, j: int) -> Column:
        return col(f"_cov_{min(i, j)}_{max(i, j)}")

    dim = len(features)
    matrix = [
        [covariance(i, j) + ridge * (i == j) for j in range(dim)] for i in range(dim)
    ]
    target_covariances = [covariance(i, dim) for i in range(dim)]
    fitted = moments.withColumn("_determinant", _determinant(matrix)).withColumns(
        {
            f"slope_{name}": try_divide(
                _determinant([*matrix[:i], target_covariances, *matrix[i + 1 :]]),
                "_determinant",
            )
            for i, name in enumerate(features)
        }
    )
    slopes = [col(f"slope_{name}") for name in features]
    mean_contribution = sum(
        slope * col(f"_mean_{name}") for slope, name in zip(slopes, features)
    )
    residual_variance = covariance(dim, dim) - sum(
        slope * (cov + ridge * slope) for slope, cov in zip(slopes, target_covariances)
    )
    return fitted.select(
        *keys,
        "samples",
        (col(f"_mean_{target}") - mean_contribution).alias("intercept"),
        *slopes,
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


def predict_linear(features: Sequence[str]) -> Column:
    """Return the prediction for rows joined with their :func:`fit_least_squares` coefficients."""
    return col("intercept") + sum(col(f"slope_{name}") * col(name) for name in features)


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    return sum(
        (-entry if j % 2 else entry)
        * _determinant([row[:j] + row[j + 1 :] for row in other_rows])
        for j, entry in enumerate(first_row)
    )
