"""Probability calibration and cost-sensitive decision thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from statloom.evaluation.classification import outcome_counts
from statloom.functions import ColumnOrName
from statloom.numerics.quadratic import warn_not_converged
from statloom.operators.aggregates import summarize
from statloom.operators.joins import join_group_values
from statloom.operators.ordering import running_totals
from statloom.session import checkpoint

MAX_STEPS = 100
STEP_TOLERANCE = 1e-6


def break_even_threshold(
    false_positive_cost: float, false_negative_cost: float
) -> float:
    """Return the probability above which a positive prediction has the lower expected cost."""
    return false_positive_cost / (false_positive_cost + false_negative_cost)


def compare_cost_thresholds(
    df: DataFrame,
    positive: ColumnOrName,
    probability: ColumnOrName,
    false_positive_cost: float,
    false_negative_cost: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the break-even threshold with the threshold that minimises cost on ``df``.

    Rows strictly above a threshold are flagged as positive, so -1 flags every row. Ties go to the largest threshold.
    Returns ``(*by, n, rule_flagged, rule_cost, best_threshold, best_cost)``.
    """
    counts = running_totals(
        outcome_counts(df, positive, probability, by),
        ["positives", "negatives"],
        ["score"],
        by,
    )
    positives = col("positives")
    negatives = col("negatives")
    score = col("score")
    flagged = score > break_even_threshold(false_positive_cost, false_negative_cost)
    flag_all_cost = false_positive_cost * col("negatives_total")
    savings = false_positive_cost * col(
        "negatives_through"
    ) - false_negative_cost * col("positives_through")
    # Compare each threshold with flagging every row. Negate thresholds so that min() picks the largest on a tie.
    cost = flag_all_cost - greatest(savings, lit(0))
    candidate = struct(
        cost.alias("cost"), when(savings >= 0, -score).otherwise(1.0).alias("negated")
    )
    return summarize(
        counts,
        by,
        n=F.sum(positives + negatives),
        rule_flagged=F.sum(when(flagged, positives + negatives).otherwise(0)),
        rule_cost=F.sum(
            when(flagged, false_positive_cost * negatives).otherwise(
                false_negative_cost * positives
            )
        ),
        best_threshold=0.0 - F.min(candidate)["negated"],
        best_cost=F.min(candidate)["cost"],
    )


def platt_scale(
    df: DataFrame, positive: ColumnOrName, score: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a logistic calibration curve per group (Platt 1999) and return ``(*by, n_fit, intercept, slope)``.

    The coefficients are null if the two classes' scores do not overlap, because no finite optimum exists.
    Each Newton step is a join and an aggregation, with the state stored as one DataFrame row per group, so there is
    no limit on the number or size of groups.
    """
    counts = checkpoint(outcome_counts(df, positive, score, by))
    state = checkpoint(_initial_platt_state(counts, by))
    for _ in range(MAX_STEPS):
        if state.where("not done").isEmpty():
            break
        state = checkpoint(
            _newton_step(join_group_values(counts, state, by), state.columns)
        )
    else:
        warn_not_converged("Platt scaling", MAX_STEPS)
    return state.selectExpr(
        *by, "n_fit", "a - b * center / scale as intercept", "b / scale as slope"
    )


def _initial_platt_state(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the initial solver state for each group.

    The log odds are a + b * (score - center) / scale. ``step_a`` and ``step_b`` hold the step to the current
    coefficients from those that achieved ``best_loss``.
    """
    aggregates = {
        "n_fit": "sum(positives + negatives)",
        "center": "sum(score * (positives + negatives)) / sum(positives + negatives)",
        "scale": "nullif(stddev_pop(score), 0)",
        "log_odds": "ln(try_divide(sum(positives), sum(negatives)))",
        "overlap": """min(score) filter (where positives > 0) < max(score) filter (where negatives > 0)
                  and max(score) filter (where positives > 0) > min(score) filter (where negatives > 0)""",
    }
    return summarize(
        counts, by, **{name: expr(sql) for name, sql in aggregates.items()}
    ).selectExpr(
        *by,
        "n_fit",
        "center",
        "scale",
        "if(overlap, log_odds, null) as a",
        "if(overlap, 0d, null) as b",
        "0d as step_a",
        "0d as step_b",
        "double('infinity') as best_loss",
        "overlap is not true as done",
    )


def _newton_step(df: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Take a Newton step for groups whose loss decreased, and backtrack by half the last step where it increased."""
    scored = df.selectExpr(
        "*",
        "(score - center) / scale as x",
        "a + b * x as odds",
        "1 / (1 + exp(-odds)) as chance",
        "positives - (positives + negatives) * chance as residual",
        "(positives + negatives) * chance * (1 - chance) as weight",
    )
    aggregates = {
        "loss": "sum((positives + negatives) * (greatest(odds, 0) + log1p(exp(-abs(odds)))) - positives * odds)",
        "g0": "sum(residual)",
        "g1": "sum(residual * x)",
        "h00": "sum(weight)",
        "h01": "sum(weight * x)",
        "h11": "sum(weight * x * x)",
    }
    steps = summarize(
        scored, state_columns, **{name: expr(sql) for name, sql in aggregates.items()}
    ).selectExpr(
        "*",
        "h00 * h11 - h01 * h01 as determinant",
        "loss <= best_loss * (1 + 1e-12) and determinant > 0 as fell",
        "case when done then 0 when fell then (h11 * g0 - h01 * g1) / determinant else -step_a / 2 end as move_a",
        "case when done then 0 when fell then (h00 * g1 - h01 * g0) / determinant else -step_b / 2 end as move_b",
    )
    updates = {
        "a": "a + move_a",
        "b": "b + move_b",
        "step_a": "if(fell, move_a, step_a / 2)",
        "step_b": "if(fell, move_b, step_b / 2)",
        "best_loss": "if(fell, loss, best_loss)",
        "done": f"done or abs(move_a) + abs(move_b) < {STEP_TOLERANCE}",
    }
    return steps.selectExpr(
        *(f"{updates.get(name, name)} as {name}" for name in state_columns)
    )
