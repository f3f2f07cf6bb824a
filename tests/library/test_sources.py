import gzip
import json
import zipfile
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException

from statloom.session import checkpoint, get_checkpoint_dir
from statloom.sources.archives import read_zipped, union_periods
from statloom.sources.delimited import (
    read_csv,
    read_written_csv,
    normalize_column_names,
    write_csv,
)
from statloom.sources.json_series import read_json_series
from statloom.sources.stages import materialize, publish
from statloom.sources.tables import collect_bounded, build_grid
from tests.support import assert_same_rows, table

EDGE_CASE_TEXTS = [
    " padded\t",
    'a "quoted", word',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    '\\"',
    "é𝄞",
    "#007",
    '"',
]


def write_archive(path: Path, **members: str) -> None:
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)


def test_normalizes_column_names():
    assert normalize_column_names(["Item Number", "ITEM-number", "", " Été? "]) == [
        "item_number",
        "item_number_2",
        "column",
        "été",
    ]


def test_plain_and_compressed_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("EXTRA,N,ID\nx,1,681485e7\nx,NA,007\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'EXTRA,N,ID\nx,junk,""\n'))
    explicit_schema_df = read_csv(spark, str(tmp_path), "id string, n int")
    assert_same_rows(explicit_schema_df, [("681485e7", 1), ("007", None), (None, None)])
    inferred_schema_df = read_csv(
        spark, str(tmp_path / "a.csv"), types={"id": "string"}, multiline=False
    )
    assert_same_rows(inferred_schema_df, [("x", 1, "681485e7"), ("x", None, "007")])
    with pytest.raises(ValueError, match=r"lacks the needed columns \['score'\]"):
        read_csv(spark, str(tmp_path), "id string, score double")


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n")
    (tmp_path / "b.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    df = table(
        spark,
        "text string, x double",
        *((text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS),
        (None, float("-inf")),
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_written_csv(spark, str(tmp_path / "out"), df.schema, multiline=True), df
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), "text string, x double"), df
    )


def test_written_csv_distinguishes_empty_string_from_null(spark, tmp_path):
    df = table(spark, "text string, x int", ("", 1), (None, 2), ("NA", None))
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_written_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_write_csv_partitions_output_and_does_not_overwrite(spark, tmp_path):
    df = table(spark, "year int, x int", (1, 10), (2, 20))
    write_csv(df, str(tmp_path / "out"), by=["year"])
    assert next((tmp_path / "out/year=2").glob("*.csv")).read_text() == "x\n20\n"
    with pytest.raises(FileExistsError):
        write_csv(df, str(tmp_path / "out"))


def test_read_zipped_unions_archives_with_schema_drift(spark, tmp_path):
    quoted_rows = "".join(
        '"' + text.replace('"', '""') + '"\t1\tkeep\n' for text in EDGE_CASE_TEXTS
    )
    write_archive(
        tmp_path / "with space.zip",
        rows=f"﻿Code\tOld Size\tkind\n{quoted_rows}",
        other="\0",
    )
    write_archive(
        tmp_path / "b.zip", rows="kind\tsize\tcode\r\nkeep\tNA\t\r\ndrop\t3\tx\r\n"
    )
    write_archive(tmp_path / "header_only.zip", rows="code\tsize\tkind\n")
    df = read_zipped(
        spark,
        f"{tmp_path}/*.zip",
        "rows",
        "code string, size int",
        aliases={"old_size": "size"},
        where={"kind": "keep"},
    )
    assert_same_rows(df, [*((text, 1) for text in EDGE_CASE_TEXTS), (None, None)])


@pytest.mark.parametrize(
    ("member", "message"),
    [("absent", "has no member absent"), ("rows", "lacks the needed col")],
)
def test_read_zipped_raises_on_missing_member_or_column(
    spark, tmp_path, member, message
):
    write_archive(tmp_path / "a.zip", rows="code\nx\n")
    with pytest.raises(PythonException, match=message):
        read_zipped(spark, str(tmp_path), member, "code string, size int").collect()


def test_read_zipped_raises_when_glob_matches_no_archives(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No archive matches"):
        read_zipped(spark, f"{tmp_path}/*.zip", "rows", "code string")


def test_union_periods_aligns_column_names(spark):
    dfs_by_year = {
        2015: table(spark, "Area int", (1,)),
        2016: table(spark, "size int, extra int", (2, 3)),
    }
    assert_same_rows(
        union_periods(dfs_by_year, "year", {"area": "size"}),
        [(1, 2015, None), (2, 2016, 3)],
    )


def test_parallel_json_arrays_are_exploded_into_rows(spark, tmp_path):
    records = [{"at": 1, "series": {"t": ["a", "b"], "v": [0.5]}}, {"at": 2}]
    (tmp_path / "a.json").write_text(json.dumps(records, indent=1))
    schema = "at int, series struct<t: array<string>, v: array<double>>"
    df = read_json_series(
        spark,
        str(tmp_path),
        schema,
        {"time": "series.t", "value": "series.v"},
        {"place": "at"},
    )
    assert df.columns == ["place", "time", "value"]
    assert_same_rows(df, [(1, "a", 0.5), (1, "b", None)])


def test_grid_has_every_combination(spark):
    assert_same_rows(
        build_grid(spark, a=["x", "y"], b=[0.1, 1, 10]),
        [(a, b) for a in "xy" for b in (0.1, 1.0, 10.0)],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_failed_write_publishes_nothing(spark, tmp_path):
    def write_then_interrupt(staging_path):
        spark.range(3).write.parquet(staging_path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, str(tmp_path / "out"), write_then_interrupt)
    assert not (tmp_path / "out").exists()
    assert publish(
        spark, str(tmp_path / "out"), spark.range(2).write.parquet, resume=True
    )
    assert not publish(spark, str(tmp_path / "out"), write_then_interrupt, resume=True)


def test_materialize_builds_once_and_preserves_schema_when_empty(spark, tmp_path):
    empty_df = table(spark, "year int, code string")
    materialize(spark, str(tmp_path), lambda: empty_df, partition_by=["year"])
    assert (
        materialize(spark, str(tmp_path), pytest.fail, partition_by=["year"]).dtypes
        == empty_df.dtypes
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_checkpoints_are_written_to_checkpoint_dir(spark):
    df = checkpoint(spark.range(5))
    assert df.count() == 5 and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
