"""CLI tests, from supplier file ingestion to request scoring."""

from pathlib import Path

import pytest

from ratecast.cli import build_parser, main
from ratecast.sources.tables import table_path
from tests.support import read_rows


@pytest.fixture
def landing(tiny_dir, tmp_path):
    for file in read_rows(tiny_dir, "rate_files"):
        path = Path(
            tmp_path, "files", f"s{file['series_id']}", Path(file["file_path"]).name
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return f"{tmp_path}/files"


def test_scoring_fails_without_model(spark, tiny_dir, tmp_path, capsys):
    requests = table_path(tiny_dir, "score_requests")
    output = f"{tmp_path}/out"
    assert (
        main(
            [
                "score-requests",
                "--requests",
                requests,
                "--models",
                str(tmp_path),
                "--output",
                output,
            ]
        )
        == 1
    )
    assert "no such model" in capsys.readouterr().err
    assert not Path(output).exists()


def test_source_options_are_mutually_exclusive():
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["clean-files", "--landing", "a", "--files", "b", "--output", "c"]
        )


def test_runs_query_by_name(spark, tiny_dir, tmp_path):
    assert (
        main(["query", "check_bundles", "--data", tiny_dir, "--output", str(tmp_path)])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/check_bundles").where("is_serving").count() == 1
    )


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("clean-rows", {"rows": "raw_rates"}, {"processed", "quarantine"}),
        ("clean-dated-rows", {"rows": "raw_rates"}, {"dated"}),
        ("build-features", {"quotes": "rate_history"}, {"features"}),
        (
            "score-history",
            {"quotes": "rate_history", "bundles": "model_bundles"},
            {"predictions"},
        ),
        (
            "report-runs",
            {"runs": "model_runs", "scores": "logged_scores"},
            {"experiments", "reports"},
        ),
        ("refresh-features", {"increment": "rate_history"}, {"quotes", "features"}),
    ],
)
def test_job_writes_tables_and_preserves_unrelated_files(
    spark, tiny_dir, tmp_path, command, inputs, written
):
    Path(tmp_path, "notes.txt").write_text("not the job's")
    options = [
        f"--{option}={table_path(tiny_dir, table)}" for option, table in inputs.items()
    ]
    assert main([command, *options, "--output", str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {"notes.txt", *written}
