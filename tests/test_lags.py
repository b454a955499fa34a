from datetime import datetime, timedelta
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storeloss.operators import lags
from storeloss.operators.history import with_visit_number
from tests.support import make_df, values

START = datetime(2017, 1, 5)

# Hour offsets from the start of a week, covering dense visits, week boundaries and long gaps.
HOURS = [0, 1, 2, 3, 4, 5, 6, 7, 100, 167, 168, 169, 336, 672, 673, 5000]
histories = st.lists(
    st.tuples(st.sampled_from("aab"), st.sampled_from(HOURS), st.integers(-9, 9)),
    min_size=20,
    max_size=60,
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def history_to_df(spark, history):
    keys, hours, losses = zip(*history)
    return make_df(
        spark,
        row_id=list(range(len(history))),
        key=list(keys),
        visit_date=[START + timedelta(hours=hour) for hour in hours],
        loss=[float(loss) for loss in losses],
    )


def expected_lag_mean(history, key, hour, period):
    prior_hours = sorted({h for k, h, _ in history if k == key and h < hour})
    if len(prior_hours) < period:
        return None
    return fmean(
        loss for k, h, loss in history if (k, h) == (key, prior_hours[-period])
    )


@pytest.fixture
def three_visits(spark):
    days_and_losses = [(0, 10), (10, 20), (10, 40), (30, 50), (30, 70)]
    return history_to_df(
        spark, [("a", 24 * day, loss) for day, loss in days_and_losses]
    )


def test_lag_by_visit_returns_prior_visit_mean(three_visits):
    lagged_df = lags.lag_by_visit(three_visits, ["key"], ["loss"], suffix="_x")
    assert values(lagged_df, "loss_lag1_x") == [None, 10, 10, 30, 30]
    assert values(lagged_df, "loss_lag2_x") == [None, None, None, 10, 10]
    complete_df = lags.lag_by_visit(
        three_visits, ["key"], ["loss"], keep_incomplete=False
    )
    assert values(complete_df, "row_id") == [3, 4]


def test_positional_lag_can_leak_current_visit(three_visits):
    lagged_df = lags.lag_positional(three_visits, ["key"], "loss")
    assert values(lagged_df, "lag1") == [None, None, None, 60, 30]
    assert values(lagged_df, "lag2") == [None, None, None, 30, None]
    assert values(lagged_df, "leaks") == [False, False, False, True, False]


def test_null_key_rows_are_kept_with_null_lags(spark):
    df = history_to_df(spark, [(None, 0, 1), (None, 1, 2), ("a", 2, 3)])
    assert values(lags.lag_by_visit(df, ["key"], ["loss"]), "loss_lag1") == [None] * 3


def test_lags_require_at_least_one_period(three_visits):
    with pytest.raises(ValueError, match="periods"):
        lags.lag_by_visit(three_visits, ["key"], ["loss"], periods=0)


@few_examples
@given(histories)
def test_lags_cross_week_boundaries(spark, history):
    rows = sorted(
        lags.lag_by_visit(
            history_to_df(spark, history), ["key"], ["loss"], periods=3
        ).collect()
    )
    for period in (1, 2, 3):
        expected = [
            expected_lag_mean(history, key, hour, period) for key, hour, _ in history
        ]
        assert [row[f"loss_lag{period}"] for row in rows] == pytest.approx(expected)


@few_examples
@given(histories)
def test_calendar_lag_includes_visit_at_exact_offset(spark, history):
    lagged_df = lags.lag_by_calendar(
        history_to_df(spark, history), ["key"], "loss", [7]
    )
    expected = [
        expected_lag_mean(history, key, hour - 167, 1) for key, hour, _ in history
    ]
    assert values(lagged_df, "lag_7d") == pytest.approx(expected)


@pytest.mark.parametrize("hours", [(9000,), (-1, 2000, 9000, *HOURS)])
@few_examples
@given(histories)
def test_lag_from_history_uses_only_strictly_earlier_visits(spark, hours, history):
    planned = [(key, hour, 0) for key in "abc" for hour in hours]
    means_df = lags.visit_means(history_to_df(spark, history), ["key"], ["loss"])
    rows = sorted(
        lags.lag_from_history(
            history_to_df(spark, planned), means_df, ["key"], ["loss"]
        ).collect()
    )
    for period in (1, 2):
        expected = [
            expected_lag_mean(history, key, hour, period) for key, hour, _ in planned
        ]
        assert [row[f"loss_lag{period}"] for row in rows] == pytest.approx(expected)


def test_visits_are_numbered_across_weeks(spark):
    numbered_df = with_visit_number(
        history_to_df(spark, [("a", hour, 0) for hour in HOURS] + [("b", 3, 0)]),
        ["key"],
    )
    assert values(numbered_df, "visit_number") == [*range(1, len(HOURS) + 1), 1]
    assert values(numbered_df, "visits") == [len(HOURS)] * len(HOURS) + [1]
