from datetime import datetime

from storeloss.__main__ import main
from storeloss.command_line import build_parser
from storeloss.plans.catalog import get_all_jobs


def test_help_lists_every_job():
    help_text = build_parser("storeloss", get_all_jobs()).format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_job_parameters_are_parsed_as_typed_options():
    options = "--start 2018-04-01 --times 2.5 --combine or".split()
    args = build_parser("storeloss", get_all_jobs()).parse_args(
        ["flag_stores", "tables", *options]
    )
    assert (args.start, args.times, args.amount, args.combine) == (
        datetime(2018, 4, 1),
        2.5,
        100,
        "or",
    )


def test_result_option_sets_output_path(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("storeloss.command_line.build_session", lambda _: spark)
    main(["lag_by_store", awkward, "--periods", "1", "--result", f"{tmp_path}/lags"])
    assert spark.read.parquet(f"{tmp_path}/lags").columns[-1].endswith("_lag1_by_store")
