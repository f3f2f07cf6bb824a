"""Copy the test tables and inject edge cases. All corrupted values and malformed JSON are synthetic."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether the first of them is a unique key).
TABLES = {
    "real_acct": (["acct", "yr"], False),
    "exterior": (["acct", "yr"], False),
    "fixtures": (["acct", "yr"], False),
    "building_res": (["acct", "yr"], False),
    "structural_elem1": (["acct", "yr"], False),
    "school_covariates": (["school"], True),
    "district_covariates": (["district"], True),
    "school_scores": (["assessment_id", "school", "split"], True),
    "submission_lines": (
        ["submission_id", "team_id", "submitted_at", "selected"],
        False,
    ),
    "cities": (["city", "lat", "lon"], True),
    "weather_responses": (["response_id", "fetched_at"], True),
    "glyph_images": (["image_id", "split"], True),
    "documents": (["doc_id"], True),
    "labels": (["doc_id"], True),
}

# To simulate skew, a third of the rows in each of these tables get the same values in these columns.
SKEWED_COLUMNS = {
    "real_acct": ["neighborhood_code", "bld_ar", "assessed_val"],
    "fixtures": ["acct", "yr"],
    "school_covariates": ["county", "map_x", "map_y"],
    "school_scores": ["school"],
    "glyph_images": ["pixels"],
}


def _make_location(latitude, longitude, times, temperatures):
    return {
        "latitude": latitude,
        "longitude": longitude,
        "hourly": {"time": times, "temperature_2m": temperatures},
    }


EDGE_CASE_BODIES = [
    json.dumps(_make_location(1.0, 1.0, ["2024-02-02T00:00"], [1.0])),
    json.dumps([_make_location(2.0, 2.0, ["2024-02-02T00:00"], [1.0])]) + " junk",
    json.dumps(
        [
            _make_location(None, 2.0, ["2024-02-02T00:00"], [1.0]),
            {"latitude": 3.0, "longitude": 3.0},
        ]
    ),
    json.dumps(
        [
            _make_location(
                4,
                4,
                [
                    "2024-01-31T21:30",
                    "2024-02-01T02:30",
                    "2024-02-30T00:00",
                    "2024-04-02T00:00",
                ],
                [0, 5, 9, 7],
            )
        ]
    ),
    json.dumps(
        [
            _make_location(
                5.0,
                5.0,
                ["2024-03-10T02:00", "2024-03-31T02:00", "2024-03-31T03:00:00", None],
                [1.5, "n/a", 2, 3, 4],
            )
        ]
    ),
    " \n"
    + json.dumps(
        [
            _make_location(
                0.0,
                6.0,
                ["2024-02-05T00:00", "2024-02-05T00:00", "2024-02-05T03:00"],
                [1.0, 2.0, -4.0],
            )
        ]
    ),
]


def _corrupt_value(value, data_type: pa.DataType, rng: random.Random):
    if pa.types.is_floating(data_type):
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -(value or 0.0)])
    if pa.types.is_string(data_type):
        text = value or ""
        return rng.choice(
            [None, "", "NA", text.lower(), f" {text}　", f' {text}, "é𝄞"\\\n\t.']
        )
    if pa.types.is_list(data_type) and value:
        return rng.choice(
            [
                None,
                [None, *value[1:]],
                [-3, *value[1:]],
                [300, *value[1:]],
                [0] * len(value),
            ]
        )
    return rng.choice([None, 0]) if pa.types.is_integer(data_type) else None


def write_edge_case_dataset(source: Path, target: Path) -> None:
    rng = random.Random(7)
    for name, (non_null_columns, has_unique_key) in TABLES.items():
        source_table = pq.read_table(source / f"{name}.parquet")
        rows = source_table.to_pylist()
        if skewed_columns := SKEWED_COLUMNS.get(name):
            template_row = next(
                row for row in rows if all(row[column] for column in skewed_columns)
            )
            for row in rng.sample(rows, len(rows) // 3):
                row.update({column: template_row[column] for column in skewed_columns})
        for row in rows:
            skip_corruption = name == "submission_lines" and row["submission_id"] % 3
            for field in source_table.schema:
                if (
                    field.name not in non_null_columns
                    and not skip_corruption
                    and rng.random() < 0.04
                ):
                    row[field.name] = _corrupt_value(row[field.name], field.type, rng)
            if "acct" in row and rng.random() < 0.05:
                row.update(
                    acct=f" {row['acct']}\n", yr=rng.choice([row["yr"], 2014, 2020])
                )
        if name == "weather_responses":
            rows += [
                {"response_id": -n, "fetched_at": datetime(2024, 4, 1), "body": b}
                for n, b in enumerate(EDGE_CASE_BODIES, 1)
            ]
        if not has_unique_key:
            rows += [
                row
                for row in rng.sample(rows, len(rows) // 20)
                if row.get("submission_id", 0) % 2 == 0
            ]
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source_table.schema),
                target / f"{name}.parquet" / f"{part}.parquet",
            )
