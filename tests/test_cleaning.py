"""The malformed dates and postal codes in these tests are synthetic."""

from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from storeloss.columns import UNIT_RATE
from storeloss.functions.dates import (
    add_days,
    elapsed_days,
    epoch_seconds,
    parse_timestamp,
)
from storeloss.functions.literals import double_sql, index_in
from storeloss.functions.postal import zip_to_int, zip_to_string
from storeloss.operators.cleaning import (
    clean_lines,
    drop_columns,
    drop_incomplete,
    with_rejection_reason,
)
from storeloss.operators.enrichment import (
    build_area_metrics,
    impute_metrics,
    income_by_zip,
)
from tests import datasets
from tests.support import make_df, values


def evaluate(spark, expression, **columns):
    return [
        value for (value,) in make_df(spark, **columns).select(expression).collect()
    ]


def make_raw_lines(spark, *lines):
    return make_df(spark, **datasets.table("visit_items", lines).to_pydict())


def test_parses_all_date_formats_with_second_precision(spark):
    timestamp = datetime(2017, 10, 1, 8, 30, 15)
    midnight = datetime(2017, 10, 1)
    expected = {
        "2017-10-01 08:30:15": timestamp,
        "2017-10-01 08:30:15.900": timestamp,
        "2017-10-01T08:30:15": timestamp,
        "10/1/2017 8:30:15": timestamp,
        "10/01/2017": midnight,
        "2017-10-01": midnight,
        "3/11/2018 2:30:00": datetime(2018, 3, 11, 2, 30),
    }
    assert evaluate(spark, parse_timestamp("text"), text=list(expected)) == list(
        expected.values()
    )


def test_malformed_partial_and_invalid_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "n/a",
        "2017",
        "2017-10",
        "08:30:15",
        "13/45/2017",
        "2/29/2018",
        "1/2/17",
    ]
    texts += [
        "2018-02-30 09:15:00",
        "2017-09-14 25:61:00",
        "0000-00-00 00:00:00",
        "2017-10-01\n",
    ]
    texts += [
        "2017-10-01 08:30:15 Europe/Paris",
        "10/1/2017 8:30:15 PM",
        "10/1/2017x",
        "1/",
    ]
    assert evaluate(spark, parse_timestamp("text"), text=texts) == [None] * len(texts)


def test_epoch_seconds_are_exact_and_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2017, 10, 1, 0, 1),
        datetime(2018, 3, 11, 2, 30),
        datetime(1969, 12, 31),
    ]
    assert evaluate(spark, epoch_seconds("at"), at=timestamps) == [
        1506816060,
        1520735400,
        -86400,
    ]


def test_elapsed_days_are_floored_durations_not_calendar_days(spark):
    ends = [datetime(2017, 1, 3, 1), datetime(2017, 1, 2, 1), datetime(2017, 1, 1, 22)]
    starts = [datetime(2017, 1, 1, 23)] * 3
    assert evaluate(spark, elapsed_days("start", "stop"), start=starts, stop=ends) == [
        1,
        0,
        -1,
    ]


def test_add_days_rounds_half_up_to_nearest_second(spark):
    days = [7.5, 15.0, 0.0, 3 * (7 / 6400)]
    actual = evaluate(
        spark,
        add_days(F.col("at"), F.col("days")),
        at=[datetime(2018, 2, 28)] * 4,
        days=days,
    )
    assert actual == [
        datetime(2018, 3, 7, 12),
        datetime(2018, 3, 15),
        datetime(2018, 2, 28),
        datetime(2018, 2, 28, 0, 4, 44),
    ]


def test_zip_to_int_parses_first_five_characters_if_digits(spark):
    codes = [
        "02134-1234",
        "021341234",
        "707",
        "K1A 0B1",
        "12-34",
        "-1234",
        "+1234",
        " 707",
        "",
        None,
    ]
    assert (
        evaluate(spark, zip_to_int("code"), code=codes)
        == [2134, 2134, 707] + [None] * 7
    )


def test_zip_to_string_zero_pads_without_truncating(spark):
    assert evaluate(spark, zip_to_string("zip"), zip=[2134, 0, 1234567]) == [
        "02134",
        "00000",
        "1234567",
    ]


def test_literals_preserve_precision_and_special_characters(spark):
    number = -1.2345678901234567e-300
    texts = ["it's", 'a "b" \\', "É", "e"]
    assert evaluate(spark, F.expr(double_sql(number)), one=[1]) == [number]
    assert evaluate(
        spark, index_in(texts, F.col("text")), text=[*texts, "E", None]
    ) == [0, 1, 2, 3, None, None]


def test_rates_divide_by_gap_and_only_zero_gap_rows_are_dropped(spark):
    raw_df = make_raw_lines(
        spark, *(datasets.line(loss=30.0, gap=gap) for gap in (10, 0.5, -0.5, 10))
    )
    assert values(clean_lines(raw_df), UNIT_RATE) == [3, -30, 3]
    assert values(clean_lines(raw_df, keep_incomplete=True), UNIT_RATE) == [
        3,
        None,
        -30,
        3,
    ]
    assert values(clean_lines(raw_df), "item_id") == ["1", "1", "1"]


def test_reports_first_matching_rejection_reason(spark):
    overrides = [
        {"qty_d": nan},
        {"creation_date": "n/a"},
        {"postal_code": "?"},
        {"gap": 0},
        {"address3": None},
    ]
    lines = [
        datasets.line(
            **{k: v for override in overrides[n:] for k, v in override.items()}
        )
        for n in range(5)
    ]
    reasons = values(
        with_rejection_reason(make_raw_lines(spark, *lines, datasets.line())), "reason"
    )
    assert reasons == [
        "missing_value",
        "bad_date",
        "bad_postal_code",
        "zero_gap",
        None,
        None,
    ]


def test_drop_incomplete_drops_null_nan_and_infinity_but_keeps_empty_strings(spark):
    df = make_df(
        spark,
        row_id=[0, 1, 2, 3, 4],
        x=[1.0, nan, -inf, None, 2.0],
        text=["", "a", "a", "a", None],
    )
    assert values(drop_incomplete(df), "row_id") == [0]
    assert values(drop_incomplete(df, ["x"]), "row_id") == [0, 4]


def test_dropping_missing_column_raises_only_when_strict(spark):
    df = make_df(spark, a=[1], b=[2])
    assert drop_columns(df, ["b", "c"], strict=False).columns == ["a"]
    with pytest.raises(ValueError, match="absent columns: c"):
        drop_columns(df, ["b", "c"])


def test_income_is_mean_of_distinct_values_per_valid_zip(spark):
    income_df = make_df(
        spark,
        **datasets.table(
            "zip_income", datasets.area_tables()["zip_income"]
        ).to_pydict(),
    )
    assert dict(income_by_zip(income_df).collect()) == {
        707: 55_000,
        2134: 60_000,
        30301: 50_000,
    }


def test_imputation_falls_back_from_zip_to_prefix_to_overall(spark):
    metrics_df = build_area_metrics(
        make_df(spark, zip_code=[100], pop2010=[nan], lapop1_10=[nan], fd_ratio=[nan]),
        make_df(spark, zip=[100, 199, 150, 900], unemp_rate=[2.0, 5.0, nan, 9.0]),
        make_df(spark, zip_zcta=[100], dens_sq_mile=[0.0]),
    )
    lines_df = make_df(spark, zip_code=[100, 100, 150, 200])
    imputed = impute_metrics(
        lines_df, metrics_df, ["unemp_rate", "dens_sq_mile"]
    ).collect()
    assert sorted(
        (r.zip_code, r.value, r.source) for r in imputed if r.figure == "unemp_rate"
    ) == [
        (100, 2, "own"),
        (150, 3.5, "prefix"),
        (200, 5, "overall"),
    ]
    assert {(r.value, r.source) for r in imputed if r.figure == "dens_sq_mile"} == {
        (None, "none")
    }
