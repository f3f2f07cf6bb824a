"""Classifier accuracy, ranking, calibration and fairness metrics. Ratios with a zero denominator are null."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from statloom.functions import ColumnOrName, as_column, total
from statloom.functions.numeric import positive_part
from statloom.operators.aggregates import summarize
from statloom.operators.joins import join_group_values, expand_grid
from statloom.operators.ordering import descending, running_totals

# Lower bound on the true-class probability, so log loss stays finite for a confident wrong prediction.
MIN_PROBABILITY = 1e-15


def confusion(
    df: DataFrame,
    actual: ColumnOrName,
    predicted: ColumnOrName,
    classes: Sequence[Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the confusion matrix as ``(*by, actual, predicted, n, row_share)``, including zero-count class pairs."""
    pairs = df.groupBy(*by, array(actual, predicted).alias("_pair")).count()
    groups = summarize(
        pairs, by, _counts=map_from_entries(collect_list(struct("_pair", "count")))
    )

    def get_count(predicted_class: Column) -> Column:
        return zeroifnull(try_element_at("_counts", array("actual", predicted_class)))

    n = get_count(col("predicted"))
    row_share = try_divide(n, total(get_count(lit(label)) for label in classes))
    cells = expand_grid(groups, actual=classes, predicted=classes)
    return cells.select(
        *by, "actual", "predicted", n.alias("n"), row_share.alias("row_share")
    )


def classification_metrics(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the four confusion matrix counts of a binary classifier and ten metrics derived from them."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    counts = summarize(
        df,
        by,
        tp=count_if(actual & predicted),
        fp=count_if(~actual & predicted),
        fn=count_if(actual & ~predicted),
        tn=count_if(~actual & ~predicted),
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fn) as tpr",
        "try_divide(fn, tp + fn) as fnr",
        "try_divide(tn, tn + fp) as tnr",
        "try_divide(fp, tn + fp) as fpr",
        "try_divide(tp, tp + fp) as ppv",
        "try_divide(fp, tp + fp) as fdr",
        "try_divide(tp + tn, tp + fp + fn + tn) as accuracy",
        "(tpr + tnr) / 2 as balanced_accuracy",
        "try_divide(2 * tp, 2 * tp + fp + fn) as f1",
        "sqrt(ppv * tpr) as fowlkes_mallows",
    )


def outcome_counts(
    df: DataFrame, actual: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, score, positives, negatives)`` for each distinct score."""
    rows = df.select(
        *by, as_column(score).alias("score"), as_column(actual).alias("_positive")
    )
    return summarize(
        rows,
        [*by, "score"],
        positives=count_if("_positive"),
        negatives=count_if(~col("_positive")),
    )


def roc_curve(
    df: DataFrame, actual: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, threshold, sensitivity, specificity, auc)`` per distinct score; score >= threshold is positive."""
    counts = running_totals(
        outcome_counts(df, actual, score, by),
        ["positives", "negatives"],
        [descending("score")],
        by,
    )
    trapezoid_area = expr(
        "try_divide(negatives, negatives_total) * try_divide(positives_through - positives / 2, positives_total)"
    )
    return join_group_values(
        counts, summarize(counts, by, auc=F.sum(trapezoid_area)), by
    ).selectExpr(
        *by,
        "score as threshold",
        "try_divide(positives_through, positives_total) as sensitivity",
        "try_divide(negatives_total - negatives_through, negatives_total) as specificity",
        "auc",
    )


def score_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    probability: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean predicted probability, observed positive rate, Brier score, log loss and hinge loss."""
    outcome = as_column(actual).cast("double")
    p = as_column(probability)
    true_class_prob = when(as_column(actual), p).otherwise(1 - p)
    return summarize(
        df,
        by,
        n=count("*"),
        mean_predicted=avg(p),
        observed_rate=avg(outcome),
        brier=avg((p - outcome) * (p - outcome)),
        log_loss=avg(-log(greatest(true_class_prob, lit(MIN_PROBABILITY)))),
        hinge=avg(positive_part(1 - (2 * outcome - 1) * (2 * p - 1))),
    )


def calibration_curve(
    df: DataFrame,
    actual: ColumnOrName,
    score: ColumnOrName,
    bins: int = 10,
    by: Sequence[str] = (),
    certain: float = 1.0,
) -> DataFrame:
    """Compute :func:`score_metrics` per equal-width ``bin`` (1-based) for scores ranging from 0 to ``certain``."""
    bin_number = least(floor(as_column(score) / (certain / bins)) + 1, lit(bins)).cast(
        "int"
    )
    return score_metrics(
        df.withColumn("bin", bin_number),
        actual,
        as_column(score) / certain,
        [*by, "bin"],
    )


def fairness_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    predicted: ColumnOrName,
    group: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return selection rate and TPR per non-null group, with the demographic parity and equal opportunity gaps."""
    predicted_positive = as_column(predicted).cast("double")
    rates = summarize(
        df.dropna(subset=group),
        [*by, group],
        n=count("*"),
        positive_rate=avg(predicted_positive),
        tpr=avg(when(as_column(actual), predicted_positive)),
    )
    gaps = summarize(
        rates,
        by,
        parity_gap=F.max("positive_rate") - F.min("positive_rate"),
        opportunity_gap=F.max("tpr") - F.min("tpr"),
    )
    return join_group_values(rates, gaps, by)
