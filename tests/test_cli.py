import pandas as pd
import pytest

from riskloom import cli
from riskloom.tracking.registry import read_champion
from tests.support import read_output_table


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert "raw_tables_to_decisions" in parser.format_help()
    for job_name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])


def test_job_runs_and_writes_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "head_rows",
            tiny_dir,
            "--table",
            "bureau",
            "--count",
            "3",
            "--result-dir",
            str(tmp_path / "head"),
        ]
    )
    assert list(pd.read_parquet(tmp_path / "head")["row_position"]) == [1, 2, 3]


def test_registration_is_idempotent_and_version_can_be_promoted(
    spark, tiny_dir, tmp_path
):
    registry_dir = str(tmp_path / "store")
    for attempt in ("first", "second"):
        cli.main(
            [
                "register_model_versions",
                tiny_dir,
                "--output-dir",
                registry_dir,
                "--result-dir",
                str(tmp_path / attempt),
            ]
        )
    first_pdf, second_pdf = (
        pd.read_parquet(tmp_path / name).set_index("run_id").sort_index()
        for name in ("first", "second")
    )
    assert first_pdf.equals(second_pdf)

    linear_model = next(
        row
        for row in read_output_table(tiny_dir, "model_registry").itertuples()
        if row.model_kind == "linear"
    )
    cli.main(
        [
            "promote_model",
            registry_dir,
            "--model-name",
            linear_model.model_name,
            "--version",
            str(linear_model.model_version),
        ]
    )
    assert read_champion(spark, registry_dir).intercept == linear_model.intercept
