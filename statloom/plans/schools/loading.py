"""Load score files and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit

from statloom.functions.conditions import case_when
from statloom.operators.sets import bind_rows
from statloom.plans.schools.inputs import SCORE
from statloom.session import checkpoint
from statloom.sources.delimited import read_csv
from statloom.sources.stages import publish

SCORE_FILE_SCHEMA = """
    assessment_id string, school string, subgroup_name string, assessment_name string,
    n_students int, percent_proficient double, split string
"""


def flag_invalid_scores(scores: DataFrame, schools: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the row's first validation failure, or null if the row is valid."""
    score = col(SCORE)
    failure_reason = case_when(
        [
            (
                col("subgroup_name").isNull() | col("assessment_name").isNull(),
                "missing_name",
            ),
            (score.isNull() | isnan(score), "missing_target"),
            (~score.between(0, 100), "target_out_of_range"),
            (col("_known").isNull(), "unknown_school"),
        ]
    )
    school_lookup = schools.select("school", lit(True).alias("_known"))
    return scores.join(school_lookup, "school", "left").select(
        *scores.columns, failure_reason.alias("problem")
    )


def load_scores(
    spark: SparkSession,
    paths: str | list[str],
    schools: DataFrame,
    output_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Load plain or compressed CSV files into the ``scores`` and ``quarantine`` tables and return their union.

    Large uncompressed files are split across tasks. Set ``multiline`` if values contain line breaks; each file is
    then read by a single task.
    """
    flagged = checkpoint(
        flag_invalid_scores(
            read_csv(spark, paths, SCORE_FILE_SCHEMA, multiline=multiline), schools
        )
    )
    tables = {
        "scores": flagged.where("problem is null").drop("problem"),
        "quarantine": flagged.where("problem is not null"),
    }
    for name, df in tables.items():
        publish(spark, f"{output_dir}/{name}", df.write.parquet)
    return bind_rows(
        *(
            spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
            for name, df in tables.items()
        )
    )
