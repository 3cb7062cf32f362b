"""The command-line runner runs a named job over a source folder."""

from __future__ import annotations

from shop_checks import data_dir
from skewkit.__main__ import main
from skewkit.cli import JOBS


def test_cli_runs_a_job_and_prints_its_rows(spark, capsys):
    main(["key_frequency", data_dir("sf0.001"), "--show", "0"])
    out = capsys.readouterr().out.strip().splitlines()
    assert int(out[-1]) == spark.read.parquet(f"{data_dir('sf0.001')}/course_shopping_cart.parquet").select(
        "courseid").distinct().count()


def test_every_job_takes_a_session_and_a_source():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source"], name
