"""Load the expected input rows for the model jobs without using Spark."""

import numpy as np

from statloom.plans.schools.inputs import CORE_FEATURES

CORE = list(CORE_FEATURES)


def _all_finite(columns):
    return " and ".join(["true", *(f"isfinite({name}::double)" for name in columns)])


def homes(data, finite_columns, where="true"):
    return data.query(
        f"from real_acct where state_class = 'A1' and {_all_finite(finite_columns)} and {where}"
    )


def read_schools(data, finite_columns=(), where="true"):
    join_sql = "school_covariates left join district_covariates using (district)"
    return data.query(
        f"from {join_sql} where {_all_finite(finite_columns)} and {where} order by school"
    ).set_index("school")


def scores(data, splits, features=CORE, where="true"):
    """Return the rows indexed by assessment ID, their feature matrix and their proficiency scores."""
    rows = data.query(f"""from school_scores join school_covariates using (school)
            where split in {splits.split()} and {_all_finite([*features, "percent_proficient"])} and {where}
            order by assessment_id""").set_index("assessment_id")
    return (
        rows,
        rows[list(features)].to_numpy(float),
        rows.percent_proficient.to_numpy(),
    )


def read_images(data, where="true"):
    """Return the rows indexed by image ID and their unscaled grayscale pixel values."""
    valid_filter = "len(pixels) = 784 and list_count(pixels) = 784"
    rows = data.query(
        f"from glyph_images where {valid_filter} and {where} order by image_id"
    ).set_index("image_id")
    return rows, np.stack(rows.pixels).astype(float)


def align_to_rows(result, rows):
    """Assert that ``result`` has exactly the same keys as ``rows``, then return it in the same order."""
    result = result.set_index(rows.index.name)
    assert sorted(result.index) == sorted(rows.index)
    return result.loc[rows.index]
