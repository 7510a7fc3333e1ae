from datetime import date, timedelta

import pytest

from cryoledger.cli import build_parser, main
from cryoledger.jobs import JOBS
from tests.support.tables import write_bank


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["box_occupancy", "--data", "bank", "--strict"])


@pytest.mark.parametrize(("days_ahead", "volume"), [(None, 6.0), (100, None)])
def test_today_option_defaults_to_current_date(spark, tmp_path, days_ahead, volume):
    draws = [
        {
            "pid": 1,
            "proc_type": proc_type,
            "collection_date": str(date.today() - timedelta(days_ago)),
        }
        for proc_type, days_ago in [("Serum", 1), ("Plasma", 70)]
    ]
    options = [
        "--data",
        write_bank(tmp_path, blood_draws=draws),
        "--output",
        f"{tmp_path}/out",
    ]
    if days_ahead:
        options += ["--today", str(date.today() + timedelta(days_ahead))]
    assert main(["patient_draw_summary", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().volume_drawn_8wk == volume


def test_strict_mode_fails_and_reports_rejects_table(spark, odd_bank, tmp_path, capsys):
    assert (
        main(["build_draws", "--data", odd_bank, "--store", str(tmp_path), "--strict"])
        == 1
    )
    assert "draws_rejects" in capsys.readouterr().err
