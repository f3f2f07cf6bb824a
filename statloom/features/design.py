"""Design matrices with scaled numeric features and treatment-coded categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit

from statloom.features.scaling import Scaler, fit_scaler
from statloom.operators.aggregates import summarize
from statloom.operators.joins import semi_join
from statloom.operators.reshape import pivot_longer
from statloom.session import checkpoint
from statloom.sources import files
from statloom.sources.stages import publish
from statloom.sources.tables import collect_bounded, create_literal_table

LEVEL_SCHEMA = "variable string, level string"
MAX_DENSE_LEVELS = 2_000


@dataclass(frozen=True)
class Design:
    """Scaling parameters and categorical levels fitted on the training data.

    ``levels`` excludes each variable's first level, which is its baseline. It is a DataFrame, so the long format
    supports any cardinality. Null and unseen values are encoded as the baseline.
    """

    scaler: Scaler
    categorical: tuple[str, ...]
    levels: DataFrame

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """Return the matrix as ``(key, feature, value)`` rows, including an intercept and omitting zero indicators."""
        numeric_exprs = {"intercept": lit(1.0)} | {
            name: self.scaler.scaled(name) for name in self.scaler.centers
        }
        wide_df = df.select(
            key, *(value.alias(name) for name, value in numeric_exprs.items())
        )
        long_df = pivot_longer(wide_df, list(numeric_exprs), "feature")
        if not self.categorical:
            return long_df
        matched_df = semi_join(
            _unpivot_categoricals(df, self.categorical, key),
            self.levels,
            ["variable", "level"],
        )
        return long_df.union(
            matched_df.select(key, concat_ws("=", "variable", "level"), lit(1.0))
        )

    @cached_property
    def columns(self) -> dict[str, Column]:
        """The matrix as named expressions, without an intercept, for models that take dense features."""
        levels = sorted(
            collect_bounded(self.levels, MAX_DENSE_LEVELS, "category levels")
        )
        return {name: self.scaler.scaled(name) for name in self.scaler.centers} | {
            f"{name}={level}": col(name).cast("string").eqNullSafe(level).cast("double")
            for name, level in levels
        }

    def save(self, path: str) -> None:
        """Save the fitted design so it can be applied to new data."""

        def write(output_dir: str) -> None:
            self.levels.write.parquet(f"{output_dir}/levels")
            metadata = {"scaler": asdict(self.scaler), "categorical": self.categorical}
            files.write_json(
                self.levels.sparkSession, f"{output_dir}/design.json", metadata
            )

        publish(self.levels.sparkSession, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Design:
        """Load a design written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/design.json")
        levels = spark.read.schema(LEVEL_SCHEMA).parquet(f"{path}/levels")
        return cls(Scaler(**metadata["scaler"]), tuple(metadata["categorical"]), levels)


def _unpivot_categoricals(
    df: DataFrame, categorical: Sequence[str], *id_columns: str
) -> DataFrame:
    wide_df = df.select(
        *id_columns, *(col(name).cast("string") for name in categorical)
    )
    return pivot_longer(wide_df, categorical, "variable", "level").where(
        "level is not null"
    )


def fit_design(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
) -> Design:
    """Compute means, standard deviations and categorical levels from the training data."""
    if categorical:
        distinct_levels = _unpivot_categoricals(train, categorical).distinct()
        baselines = summarize(distinct_levels, ["variable"], level=F.min("level"))
        levels = checkpoint(
            distinct_levels.join(
                broadcast(baselines), distinct_levels.columns, "left_anti"
            )
        )
    else:
        levels = create_literal_table(train.sparkSession, [], LEVEL_SCHEMA)
    return Design(fit_scaler(train, numeric), tuple(categorical), levels)
