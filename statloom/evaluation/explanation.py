"""What a model relies on. Both methods need nothing of it but ``transform``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from statloom.evaluation.regression import mean_squared_error
from statloom.functions import quoted
from statloom.functions.draws import key_hash
from statloom.models import Predictor
from statloom.numerics.selection import column_quantiles
from statloom.operators.aggregates import summarize
from statloom.operators.joins import join_group_values, expand_grid
from statloom.sources.tables import create_literal_table

RING_ROWS = 256


def permutation_importance(
    model: Predictor,
    df: DataFrame,
    key: str,
    y: str,
    features: Sequence[str],
    repeats: int,
    seed: int,
) -> DataFrame:
    """``(feature, base_mse, importance)``: the mean rise in squared error when a feature is shuffled (Breiman 2001).

    The rows are dealt into small random rings, and the n-th shuffle passes every value n places on along its ring.
    Any row may so receive any other's value, yet all shuffles of all features need just one exchange of the rows.
    """
    rings = df.count() // RING_ROWS + 1
    dealt = df.select(key_hash(seed, key).alias("_draw"), "*")
    members = sort_array(collect_list(struct(*dealt.columns)))
    seated = summarize(
        dealt.withColumn("_ring", pmod("_draw", lit(rings))), ["_ring"], own=members
    )
    turned = expand_grid(seated, shuffle=range(1, repeats + 1)).selectExpr(
        "own",
        "concat(slice(own, shuffle % size(own) + 1, size(own)), slice(own, 1, shuffle % size(own))) as _donor",
    )
    paired = expand_grid(
        turned.select(inline(arrays_zip("own", "_donor"))).select("own.*", "_donor"),
        feature=features,
    )
    swapped = {
        name: when(col("feature") == name, col("_donor")[name]).otherwise(col(name))
        for name in features
    }
    errors = summarize(
        model.transform(paired.withColumns(swapped)),
        ["feature"],
        mse=mean_squared_error(y),
    )
    baseline = summarize(model.transform(df), base_mse=mean_squared_error(y))
    return join_group_values(errors, baseline, ()).selectExpr(
        "feature", "base_mse", "mse - base_mse as importance"
    )


def partial_effects(
    model: Predictor, df: DataFrame, features: Sequence[str], steps: int = 20
) -> DataFrame:
    """``(feature, grid_index, feature_value, prediction)`` along each feature's range, the others at their medians."""
    summary = column_quantiles(df, features, [0, 0.5, 1])
    rows = [
        (
            name,
            index,
            value,
            *(value if other == name else summary[other][1] for other in features),
        )
        for name, (low, _, high) in summary.items()
        for index, value in enumerate(
            low + (high - low) * step / steps for step in range(steps + 1)
        )
    ]
    schema = ", ".join(
        [
            "feature string, grid_index int, feature_value double",
            *(f"{quoted(name)} double" for name in features),
        ]
    )
    probes = create_literal_table(df.sparkSession, rows, schema)
    return model.transform(probes).select(
        "feature", "grid_index", "feature_value", "prediction"
    )
