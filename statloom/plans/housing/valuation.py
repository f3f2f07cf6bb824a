"""Models of home values and assessment protests. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, least, lit, log

from statloom.models.descent import (
    gradient_descent_from_factor,
    mini_batch_gradient_descent,
)
from statloom.models.glm import GlmSpec, GlmFit, fit_glms, fit_robust
from statloom.models.linear import (
    is_percent_error_defined,
    fit_least_squares_by_group,
    fit_percent_error_models,
    solve_triangular_factor,
)
from statloom.models.local import fit_piecewise_linear
from statloom.models.trees import find_best_splits
from statloom.numerics import losses
from statloom.numerics.moments import triangular_factors
from statloom.operators.aggregates import summarize
from statloom.operators.columns import keep_finite
from statloom.plans import DEFAULT_SEED
from statloom.plans.housing.roll import homes
from statloom.sources.tables import create_literal_table

VALUE_COLUMN = "assessed_val"
AREA_COLUMNS = ("bld_ar", "land_ar")

ROBUST_LOSSES = {
    "absolute": losses.two_sided(),
    "quantile": losses.two_sided(under=0.9, over=0.1),
    "huber": losses.huber(20_000.0),
    "insensitive": losses.two_sided(margin=10_000.0),
}


def _log_transform(df: DataFrame) -> DataFrame:
    """Log-transform the value and area columns, keeping only rows where all three are finite and positive."""
    positive_df = keep_finite(df, [VALUE_COLUMN, *AREA_COLUMNS]).where(
        least(VALUE_COLUMN, *AREA_COLUMNS) > 0
    )
    return positive_df.withColumns(
        {name: log(name) for name in (VALUE_COLUMN, *AREA_COLUMNS)}
    )


def ols_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS regressions of building value and land value on building and land area, per neighbourhood."""
    response_cols = ("bld_val", "land_val")
    fits_df = fit_least_squares_by_group(
        keep_finite(homes(spark, data_dir), [*AREA_COLUMNS, *response_cols]),
        response_cols,
        AREA_COLUMNS,
        ["neighborhood_code"],
    )
    return fits_df.selectExpr(
        "neighborhood_code",
        "response",
        "n",
        "intercept",
        "slopes[0] as bld_slope",
        "slopes[1] as land_slope",
        "r2",
    )


def percent_error_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each year's values as a quadratic in building area (1,000 sq ft), minimising mean squared percent error."""
    x = col("bld_ar") / 1000
    df = keep_finite(homes(spark, data_dir), ["bld_ar", VALUE_COLUMN])
    fits = fit_percent_error_models(df, VALUE_COLUMN, [x, x * x], by="yr")
    estimates_df = create_literal_table(
        spark,
        (
            (year, model.intercept, *model.slopes, mspe)
            for year, (model, mspe) in fits.items()
        ),
        "yr int, b0 double, b1 double, b2 double, mspe double",
    )
    is_valid = is_percent_error_defined(VALUE_COLUMN)
    return summarize(
        df, ["yr"], n=count_if(is_valid), n_rejected=count_if(~is_valid)
    ).join(estimates_df, "yr", "left")


def percent_error_descent(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1e-6,
    max_updates: int = 1_000_000,
) -> DataFrame:
    """Minimise each year's squared percent error by gradient descent, and compare the coefficients to the exact fit."""
    x = col("bld_ar") / 1000
    y = col(VALUE_COLUMN) / 100_000
    df = keep_finite(homes(spark, data_dir), ["bld_ar", VALUE_COLUMN]).where(
        is_percent_error_defined(y)
    )
    full_rank_years = {
        year
        for year, n_distinct_areas in df.groupBy("yr").agg(count_distinct(x)).collect()
        if n_distinct_areas >= 3
    }
    results = []
    for year, (n, factor) in triangular_factors(
        df, [1 / y, x / y, x * x / y, lit(1.0)], "yr"
    ).items():
        if year in full_rank_years:
            *convergence_stats, coefficients = gradient_descent_from_factor(
                factor, tolerance, max_updates
            )
            residuals = factor[:, :-1] @ coefficients - factor[:, -1]
            max_abs_diff = abs(
                coefficients - solve_triangular_factor(factor, len(coefficients))[0]
            ).max()
            results.append(
                (
                    year,
                    n,
                    *convergence_stats,
                    *coefficients,
                    residuals @ residuals / n,
                    max_abs_diff,
                )
            )
    schema = """yr int, n bigint, step_size double, n_updates int, converged boolean,
                b0 double, b1 double, b2 double, mspe double, exact_gap double"""
    return create_literal_table(spark, results, schema)


def minibatch_descent(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 5,
    batches: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit log value on the log areas by mini-batch gradient descent, and report the model after each epoch."""
    n, epoch_history = mini_batch_gradient_descent(
        _log_transform(homes(spark, data_dir)),
        VALUE_COLUMN,
        AREA_COLUMNS,
        epochs,
        batches,
        seed,
    )
    return create_literal_table(
        spark,
        (
            (epoch, n, *model.coefficients.values(), mse)
            for epoch, (model, mse) in enumerate(epoch_history)
        ),
        "epoch int, n bigint, intercept double, bld_slope double, land_slope double, mse double",
    )


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress value on building and land area under four losses that are more robust to outliers than squared error."""
    fits = fit_robust(
        keep_finite(homes(spark, data_dir), [VALUE_COLUMN, *AREA_COLUMNS]),
        VALUE_COLUMN,
        AREA_COLUMNS,
        ROBUST_LOSSES,
    )
    return create_literal_table(
        spark,
        (
            (name, fit.n, *fit.model.coefficients.values(), fit.loss / (fit.n or 1))
            for name, fit in fits.items()
        ),
        "loss string, n bigint, intercept double, bld_slope double, land_slope double, mean_loss double",
    )


def piecewise_linear(spark: SparkSession, data_dir: str, buckets: int = 5) -> DataFrame:
    """Fit a separate linear regression of value on building area in each equal-frequency bucket."""
    return fit_piecewise_linear(
        keep_finite(homes(spark, data_dir), ["bld_ar", VALUE_COLUMN]),
        VALUE_COLUMN,
        "bld_ar",
        buckets,
    )


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact split minimising the SSE of value for each area and year feature, and flag the best overall."""
    features = [*AREA_COLUMNS, "yr_impr", "yr"]
    splits_df = find_best_splits(
        keep_finite(homes(spark, data_dir), [VALUE_COLUMN, *features]),
        VALUE_COLUMN,
        features,
    )
    sorted_rows = sorted(splits_df.collect(), key=lambda row: (row.sse, row.feature))
    flagged_rows = ((*row, index == 0) for index, row in enumerate(sorted_rows))
    return create_literal_table(
        spark, flagged_rows, splits_df.withColumn("is_best", lit(True)).schema
    )


def _fit_protest_models(
    spark: SparkSession, data_dir: str, model_specs: dict[str, GlmSpec]
) -> dict[str, GlmFit]:
    df = _log_transform(homes(spark, data_dir).where("protested != ''"))
    fits = fit_glms(
        df, col("protested") == "Y", [VALUE_COLUMN, *AREA_COLUMNS], model_specs
    )
    return {name: fit.if_identified() for name, fit in fits.items()}


def protest_logistic(
    spark: SparkSession, data_dir: str, penalty: float = 9.0
) -> DataFrame:
    """Fit unpenalised, ridge and lasso logistic regressions of protests on log value and log areas."""
    fits = _fit_protest_models(
        spark,
        data_dir,
        {
            "plain": GlmSpec(),
            "ridge": GlmSpec(l2=penalty),
            "lasso": GlmSpec(l1=penalty),
        },
    )
    rows = (
        (name, term, fit.n, estimate, std_error, fit.loss / (fit.n or 1))
        for name, fit in fits.items()
        for (term, estimate), std_error in zip(
            fit.model.coefficients.items(), fit.standard_errors
        )
    )
    return create_literal_table(
        spark,
        rows,
        "model string, term string, n bigint, estimate double, std_error double, log_loss double",
    )


def probit_cauchit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit probit and cauchit GLMs of protests on log value and log areas."""
    fits = _fit_protest_models(
        spark, data_dir, {link: GlmSpec(link) for link in ("probit", "cauchit")}
    )
    rows = (
        (link, term, fit.n, estimate, -fit.loss)
        for link, fit in fits.items()
        for term, estimate in fit.model.coefficients.items()
    )
    return create_literal_table(
        spark,
        rows,
        "link string, term string, n bigint, estimate double, log_likelihood double",
    )
