"""Test the audit reports against hand-calculated results for seven synthetic line items."""

from datetime import datetime
from math import nan

import pytest

from tests import datasets
from tests.datasets import line

JUNE = datetime(2017, 6, 1)
JULY = datetime(2017, 7, 1)
AUGUST = datetime(2017, 7, 31)

# Store A has daily losses of $1, $3 and $5. Its last visit includes a new item and a new category.
LINES = [
    line("A", JUNE, loss=10.0),
    line("A", JULY, loss=30.0, item_id=2),
    line("A", AUGUST, loss=50.0, duration=9),
    line("A", AUGUST, loss=50.0, item_id=3, ship_id=2),
    line("A", AUGUST, loss=50.0, item_category="Y", address3=None),
    line("B", JUNE, loss=-0.0, customer_id=2, postal_code="00707", city="Z"),
    line("B", JULY, loss=0.0, customer_id=None, unit_price=nan),
]
LOOKUPS = {
    "food_access": [
        {"zip_code": 2134, "pop2010": 1.0, "lapop1_10": 1.0, "fd_ratio": 1.0},
        {"zip_code": 707, "pop2010": 7.0, "lapop1_10": 1.0, "fd_ratio": 1.0},
    ],
    "unemployment": [
        {"zip": zip_code, "unemp_rate": 4.0} for zip_code in (2134, 707, 5)
    ],
    "pop_density": [
        {"zip_zcta": zip_code, "dens_sq_mile": 9.0} for zip_code in (2134, 707)
    ],
    "zip_income": [
        {"zipcode": zip_code, "avg_income": 5e4} for zip_code in (707, 707, None)
    ],
    "city_crime": [{"state": "X", "city": "Z", "crime_rate": 1.0}],
    "store_directory": [{"address1": "A", "state": "QB", "zip_code": "99999"}],
}

# Expected output rows per job. Only a subset is listed for visit_column_profile.
EXPECTED = {
    "visit_column_profile": [
        ("address1", 7, 0, 2, 5, False),
        ("address3", 7, 1, 1, 6, True),
        ("customer_id", 7, 1, 2, 5, False),
        ("unit_price", 7, 1, 1, 6, True),
        (datasets.UNIT_LOSS, 7, 0, 4, 3, False),
    ],
    "redundant_column_audit": [
        ("address3", 6, 0, 1, True),
        ("dist_customer_id", 7, 0, 0, True),
        ("duration", 6, 1, 0, False),
        ("pog_version_timestamp", 7, 0, 0, True),
    ],
    "lookup_key_audit": [
        ("city_crime", 1, 0, 1, 0, 0, 1, 5),
        ("food_access", 2, 0, 2, 0, 0, 6, 0),
        ("pop_density", 2, 0, 2, 0, 0, 6, 0),
        ("store_directory", 1, 0, 1, 0, 0, 5, 1),
        ("unemployment", 3, 0, 3, 0, 1, 6, 0),
        ("zip_income", 3, 1, 1, 1, 0, 1, 5),
    ],
    "store_key_audit": [
        ("A", 5, 3, 3, 2, 1, 1, True, False),
        ("B", 1, 1, 1, 1, 1, 1, False, None),
    ],
    "row_attrition": [
        ("1", 5, 5, 5, 0, 2, 0.4),
        ("2", 1, 1, 1, 1, 0, 0),
        ("unknown", 1, 0, 0, 0, 0, 0),
    ],
    "covariate_screen": [
        # The losses' total sum of squares is 149/6; the between-ZIP-code component is 361/30.
        ("pop2010", 6, 2, 1, -((361 / 30 / (149 / 6)) ** 0.5)),
        *(
            (name, 6, 2, 1, None)
            for name in "lapop1_10 fd_ratio unemp_rate dens_sq_mile".split()
        ),
        *((name, 1, 1, 1 / 6, None) for name in ("avg_income", "crime_rate")),
    ],
    "visit_cadence_stats": [
        ("all", "all", 2, 1, 10, 200**0.5, 30),
        ("state", "QB", 1, 0, 20, None, 30),
        ("state", "unknown", 1, 1, 0, None, None),
    ],
    "lag_with_fallback": [
        (0, "A", JUNE, "none", None, None),
        (1, "A", JULY, "category", JUNE, 1),
        (2, "A", AUGUST, "item", JUNE, 1),
        (3, "A", AUGUST, "category", JULY, 3),
        (4, "A", AUGUST, "store", JULY, 3),
        (5, "B", JUNE, "none", None, None),
    ],
}


@pytest.fixture(scope="module")
def seven_lines(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("seven_lines"), visit_items=LINES, **LOOKUPS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(run_job, seven_lines, name):
    rows = [tuple(row.values()) for row in run_job(name, seven_lines).to_pylist()]
    if name == "visit_column_profile":
        rows = [
            row
            for row in rows
            if row[0] in {expected_row[0] for expected_row in EXPECTED[name]}
        ]
    assert sorted(rows) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(EXPECTED[name])
    ]
