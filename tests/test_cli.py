import shutil

import pandas as pd
import pytest

from statloom import cli


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_applies_options_and_rejects_existing_output(small, tmp_path):
    command = [
        "run",
        "fixed_size_sample",
        "--tables",
        small.path,
        "--output",
        str(tmp_path),
        "--set",
        "size=7",
    ]
    cli.main(command)
    assert len(pd.read_parquet(tmp_path / "result")) == 7
    with pytest.raises(SystemExit, match="already holds"):
        cli.main(command)


def test_parse_job_options_preserves_strings_and_rejects_unknown_options():
    job = cli.JOBS["competition_release"]
    assert cli.parse_job_options(job, ["salt=123", "seed=5"], "out") == {
        "output_dir": "out",
        "salt": "123",
        "seed": 5,
    }
    with pytest.raises(SystemExit, match="no setting 'pepper'"):
        cli.parse_job_options(job, ["pepper=1"], None)


def test_scoring_stream_trains_model_on_first_start(small, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{small.path}/school_scores.parquet", tmp_path / "inbox/first.parquet"
    )
    cli.main(
        [
            "stream",
            "scoring",
            "--tables",
            small.path,
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            str(tmp_path),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "predictions")) == len(
        small.query("from school_scores where split != 'train'")
    )
