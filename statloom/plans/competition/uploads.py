"""Competition host jobs: submission validation, parity checks and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    explode,
    greatest,
    lit,
    raise_error,
    when,
)

from statloom.evaluation.regression import (
    max_abs_difference,
    mean_squared_error,
    prediction_ranges,
    relative_score,
)
from statloom.functions.dates import combine_date_time, format_date, format_datetime
from statloom.functions.numeric import finite_or_null
from statloom.functions.text import extract, format_template
from statloom.operators.aggregates import (
    concat_by_group,
    with_group_aggregates,
    summarize,
)
from statloom.operators.columns import derive_columns
from statloom.operators.joins import join_group_values, inner_join
from statloom.operators.ordering import descending, first_k_per_group, rank, sort
from statloom.operators.sets import bind_rows
from statloom.plans.competition.baselines import predict_county_means
from statloom.plans.schools.inputs import (
    SCORE,
    TEST_SPLITS,
    read_labelled_scores,
    scores,
)
from statloom.session import (
    rebalance_oversized_splits,
    bounded_tasks,
    checkpoint,
    new_run_dir,
)
from statloom.sources.delimited import write_csv
from statloom.sources.tables import read_table

# Competition rules.
DEADLINE = "2024-05-19 23:55:00"
MAX_UPLOADS_PER_DAY = 2
MAX_FINAL_SELECTIONS = 2
PARITY_TOLERANCE = 1e-8

ERROR_COUNT_COLUMNS = ("n_missing", "n_unknown", "n_conflicting", "n_blank")


def _summarize_uploads(lines: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row per submission with its metadata, validation error counts and MSE on each test split."""
    metadata_aggs = {
        "team_id": F.min("team_id"),
        "submitted_at": F.min("submitted_at"),
        "selected": F.max("selected"),
    }
    deduplicated = summarize(
        lines, ["submission_id", "assessment_id", "prediction"], **metadata_aggs
    )
    finite_prediction = finite_or_null("prediction")
    per_assessment = summarize(
        deduplicated,
        ["submission_id", "assessment_id"],
        **metadata_aggs,
        lines=count("*"),
        blank=count_if(finite_prediction.isNull()),
        value=F.max(finite_prediction),
    )
    return summarize(
        per_assessment.join(
            test_df.select("assessment_id", "split", SCORE), "assessment_id", "left"
        ),
        ["submission_id"],
        **metadata_aggs,
        n_lines=F.sum("lines"),
        n_missing=test_df.count() - count("split"),
        n_unknown=F.sum(when(col("split").isNull(), col("lines")).otherwise(0)),
        n_conflicting=count_if(col("assessment_id").isNotNull() & (col("lines") > 1)),
        n_blank=F.sum("blank"),
        **{
            f"{split}_mse": mean_squared_error(
                when(col("split") == split, finite_or_null(SCORE)), "value"
            )
            for split in TEST_SPLITS
        },
    )


def validate_uploads(
    lines: DataFrame, test_df: DataFrame, deadline: str = DEADLINE
) -> DataFrame:
    """Return one row per submission with its validation error counts, ``status`` and MSE on each test split.

    Rows are aggregated by submission and assessment ID before the join to the test set, so neither a large
    submission nor a heavily duplicated ID creates a hot key. Nearly every row is its own group, so tasks are
    sized by row count regardless of the file layout.
    """
    lines = lines.select(
        "submission_id",
        "team_id",
        "submitted_at",
        "selected",
        "assessment_id",
        "prediction",
    )
    with bounded_tasks(lines):
        uploads = _summarize_uploads(rebalance_oversized_splits(lines), test_df)
        uploads_with_day = checkpoint(
            uploads.withColumn("day", col("submitted_at").cast("date"))
        )
    within_limit = first_k_per_group(
        uploads_with_day,
        MAX_UPLOADS_PER_DAY,
        ["submitted_at", "submission_id"],
        ["team_id", "day"],
        "turn",
    )
    status = (
        when(col("submitted_at") > lit(deadline).cast("timestamp_ntz"), "late")
        .when(col("turn").isNull(), "over_limit")
        .when(greatest(*ERROR_COUNT_COLUMNS) > 0, "malformed")
        .otherwise("accepted")
    )
    ranked_uploads = uploads_with_day.join(
        within_limit.select("submission_id", "turn"), "submission_id", "left"
    )
    return ranked_uploads.withColumn("status", status).drop("day", "turn")


def _load_validated_uploads(
    spark: SparkSession, data_dir: str, deadline: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "submission_lines")
    return validate_uploads(lines, scores(spark, data_dir, TEST_SPLITS), deadline)


def submission_validation(
    spark: SparkSession, data_dir: str, deadline: str = DEADLINE
) -> DataFrame:
    """Validate each submission against the deadline, the daily limit and test set coverage."""
    uploads = _load_validated_uploads(spark, data_dir, deadline)
    return uploads.select(
        "submission_id",
        "team_id",
        "submitted_at",
        "n_lines",
        *ERROR_COUNT_COLUMNS,
        "status",
    )


def upload_calendar(
    spark: SparkSession, data_dir: str, deadline: str = DEADLINE
) -> DataFrame:
    """Return one calendar entry per team and upload day, with the upload times and days until the deadline."""
    lines = read_table(spark, data_dir, "submission_lines")
    uploads = summarize(
        lines, ["submission_id"], team_id=F.min("team_id"), sent=F.min("submitted_at")
    )
    upload_times = derive_columns(
        uploads,
        day=col("sent").cast("date"),
        times=extract(format_datetime("sent"), "T(.*)", 1),
    )
    return derive_columns(
        concat_by_group(upload_times, "times", ["team_id", "day"]),
        days_left=date_diff(lit(deadline).cast("date"), "day"),
        subject=format_template(
            "Team {team_id} uploaded on {date}", date=format_date("day")
        ),
    )


def daily_standings(
    spark: SparkSession,
    data_dir: str,
    closing_time: str = "11:55pm",
    deadline: str = DEADLINE,
) -> DataFrame:
    """Build daily leaderboard snapshots, ranking teams by their best public MSE as of each day's closing time."""
    uploads = _load_validated_uploads(spark, data_dir, deadline)
    cutoff = combine_date_time(col("submitted_at").cast("date"), lit(closing_time))
    parse_error = raise_error(
        f"{closing_time!r} is no clock time such as '23:55' or '11:55pm'."
    )
    daily_cutoffs = summarize(
        uploads, closings=collect_set(coalesce(cutoff, parse_error))
    )
    eligible = join_group_values(
        uploads.where("status = 'accepted' and public_mse is not null"),
        daily_cutoffs,
        (),
    )
    snapshots = eligible.withColumn("closes_at", explode("closings")).where(
        "submitted_at <= closes_at"
    )
    team_scores = summarize(
        snapshots,
        ["closes_at", "team_id"],
        n_uploads=count("*"),
        public_mse=F.min("public_mse"),
    )
    return rank(checkpoint(team_scores), "public_mse", ["closes_at"]).withColumn(
        "place", col("place").cast("int")
    )


def leaderboard_grades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline: str = DEADLINE,
) -> DataFrame:
    """Rank teams by their final selections, grade them against the county-mean baseline, and write both leaderboards."""
    accepted = _load_validated_uploads(spark, data_dir, deadline).where(
        "status = 'accepted'"
    )
    latest_first = [descending("submitted_at"), descending("submission_id")]
    final_selections = first_k_per_group(
        accepted.where("selected"), MAX_FINAL_SELECTIONS, latest_first, ["team_id"]
    )
    eligible_scores = bind_rows(
        accepted.select("team_id", "public_mse"),
        final_selections.select("team_id", "private_mse"),
    )
    team_scores = summarize(
        eligible_scores,
        ["team_id"],
        public_mse=F.min("public_mse"),
        private_mse=F.min("private_mse"),
    )
    baseline = predict_county_means(
        spark, data_dir, read_labelled_scores(spark, data_dir, ["private"])
    )
    with_baseline = checkpoint(
        join_group_values(
            team_scores, summarize(baseline, baseline_mse=mean_squared_error(SCORE)), ()
        )
    )
    grade = 50 * (
        1 + relative_score(col("private_mse"), col("baseline_mse"), col("best"))
    )
    ranked_teams = with_group_aggregates(
        rank(with_baseline, "private_mse"), best=F.min("private_mse")
    )
    ranking = checkpoint(
        ranked_teams.select(
            *with_baseline.columns, grade.alias("grade"), col("place").cast("int")
        )
    )

    run_dir = output_dir or new_run_dir(spark, "leaderboard_grades")
    write_csv(
        sort(ranking.select("team_id", "public_mse"), "public_mse", "team_id"),
        f"{run_dir}/public_leaderboard",
    )
    write_csv(sort(ranking, "place", "team_id"), f"{run_dir}/final_ranking")
    return ranking


def submission_parity(
    spark: SparkSession, data_dir: str, must_agree: tuple[int, int] | None = None
) -> DataFrame:
    """Compare each pair of a team's submissions; with ``must_agree``, check only that pair and raise on a mismatch.

    Predictions are first aggregated to a range per submission and assessment ID, then self-joined on team and
    assessment ID.
    """
    lines = read_table(spark, data_dir, "submission_lines")
    if must_agree:
        lines = lines.where(col("submission_id").isin(*must_agree))
    teams = checkpoint(summarize(lines, ["submission_id"], team_id=F.min("team_id")))
    ranges = prediction_ranges(lines, ["submission_id", "assessment_id"], "prediction")
    ranges = checkpoint(
        inner_join(ranges, teams, ["submission_id"]).withColumnRenamed(
            "submission_id", "submission"
        )
    )
    uploads = summarize(
        ranges,
        ["team_id", "submission"],
        n=F.sum("lines"),
        blank=F.sum("blank"),
        ids=count("assessment_id"),
    )

    def self_join_pairs(df: DataFrame, *join_keys: str) -> DataFrame:
        return inner_join(df, df, join_keys, ("_a", "_b")).where(
            "submission_a < submission_b"
        )

    pair_keys = ["submission_a", "submission_b"]
    matched_ranges = self_join_pairs(
        ranges.where("assessment_id is not null"), "team_id", "assessment_id"
    )
    overlaps = summarize(
        matched_ranges,
        pair_keys,
        shared=count("*"),
        max_abs_diff=max_abs_difference(("_a", "_b")),
    )
    parity = (
        self_join_pairs(uploads, "team_id")
        .join(overlaps, pair_keys, "left")
        .selectExpr(
            *pair_keys,
            "n_a",
            "n_b",
            f"{scores(spark, data_dir, TEST_SPLITS).count()}L as n_test",
            "ids_a + ids_b - 2 * coalesce(shared, 0) as n_unmatched",
            "max_abs_diff",
            f"""(n_a = n_test and n_b = n_test and n_unmatched + blank_a + blank_b = 0
                 and max_abs_diff < {PARITY_TOLERANCE}) is true as agree""",
        )
    )
    if must_agree:
        row = parity.first()
        if not (row and row.agree):
            raise ValueError(
                f"The uploads {must_agree} do not agree: {row or 'they are not two of one team'}."
            )
    return parity
