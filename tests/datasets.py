"""Small input tables for tests. All addresses, statistics and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from storeloss.columns import UNIT_LOSS, VALUE_LOSS
from storeloss.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
ROW_KEYS = {"visit_items": "row_id", "planned_items": "plan_id"}

HOT_STORE = "1 DEPOT PLAZA"
CATEGORIES = ["TOYS", "Toys", "DÉCOR", "MAPS/GUIDES", "A.B `C` & 'D'"]
ZIPS = [707, 2134, 2135, 2199, 30301, 30302, 60601, 60602, 88888]
DATE_FORMS = [
    lambda t: f"{t:%Y-%m-%d %H:%M:%S}",
    lambda t: f"{t:%Y-%m-%d %H:%M:%S}.900",
    lambda t: f"{t:%Y-%m-%dT%H:%M:%S}",
    lambda t: f"{t.month}/{t.day}/{t.year} {t.hour}:{t:%M:%S}",
]


def table(name, rows):
    """Build an Arrow table with the declared schema, defaulting the row key to the row index."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    if name in ROW_KEYS:
        rows = [{ROW_KEYS[name]: index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows, schema)


def write(output_dir, **rows_by_table):
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def line(store="1 ELM ST", visit=datetime(2017, 6, 11), gap=10, loss=10.0, **overrides):
    """Build a raw count line that passes cleaning unless ``overrides`` make it invalid."""
    defaults = {"bigint": 1, "double": 1.0, "string": "X", "timestamp_ntz": visit}
    row = {
        name: defaults[dtype]
        for name, dtype in SCHEMAS["visit_items"].items()
        if name != "row_id"
    }
    row |= dict.fromkeys(["visit_date", "creation_date", "last_edit_date"], str(visit))
    row |= dict.fromkeys(
        ["prev_visit_date", "prev_item_move_date"], str(visit - timedelta(gap))
    )
    row |= {
        "address1": store,
        "postal_code": "02134",
        "duration": 0,
        "dist_customer_id": -1,
    }
    return row | {UNIT_LOSS: loss, VALUE_LOSS: loss} | overrides


def area_tables():
    """Build area lookup tables covering each missing-data case; ZIP 88888 is absent from all."""
    food_access = [
        {
            "zip_code": z,
            "pop2010": 900.0 + z % 977,
            "lapop1_10": z % 89 + 1.0,
            "fd_ratio": z % 7 / 9,
        }
        for z in ZIPS[:-1]
    ]
    food_access[3]["lapop1_10"] = nan
    return {
        "food_access": food_access,
        "unemployment": [
            {"zip": z, "unemp_rate": 3 + z % 11 / 2} for z in ZIPS[:-1] if z != 30302
        ],
        "pop_density": [
            {"zip_zcta": z, "dens_sq_mile": 0.0 if z == 60602 else 5.0 + z % 613}
            for z in ZIPS[:-1]
        ],
        "zip_income": [
            {"zipcode": z, "avg_income": income}
            for z, income in [
                (707, 4e4),
                (707, 4e4),
                (707, 7e4),
                (2134, 6e4),
                (2135, nan),
            ]
            + [(30301, 5e4), (None, 9e4), (0, 1e5), (99999, 1e5)]
        ],
        "city_crime": [
            {"state": "QB", "city": "TOWN 0", "crime_rate": 800.0},
            {"state": "ZV", "city": "TOWN 0", "crime_rate": 1500.0},
            {"state": "QB", "city": "Town 1", "crime_rate": 900.0},
            {"state": "ZV", "city": "TOWN 2", "crime_rate": nan},
        ],
    }


def edge_case_tables(num_stores=36, seed=3):
    """Build edge-case tables with autocorrelated losses. One hot key has a third of the lines."""
    rng = random.Random(seed)
    lines, planned, directory = [], [], []
    for index in range(num_stores):
        address = f"{index} ELM ST" if index else HOT_STORE
        zip_code = ZIPS[index % len(ZIPS)]
        location = {"state": ["QB", "ZV"][index % 2], "city": f"TOWN {index % 3}"}
        start = datetime(2017, 12, 2) if index == 10 else datetime(2017, 5, 1)
        visits = [
            start
            + timedelta(
                seconds=rng.randrange((datetime(2018, 3, 22) - start).days * 86_400)
            )
            for _ in range({0: 6 * num_stores, 9: 1, 11: 2}.get(index, 12))
        ]
        base_loss = {
            category: rng.expovariate(1) * (1 + index % 4) for category in CATEGORIES
        }
        for visit in visits:
            for category in [*rng.sample(CATEGORIES, 2), "TOYS"]:
                gap = rng.randint(20, 35)
                price = rng.choice([4.99, 9.99, 19.99])
                units = round(
                    gap * base_loss[category] * rng.uniform(0.6, 1.4) / 4
                ) - rng.randint(0, 1)
                line_zip = rng.choice(ZIPS) if address == HOT_STORE else zip_code
                lines.append(
                    line(address, visit, gap, float(units), **location)
                    | {VALUE_LOSS: units * price, "unit_price": price}
                    | {"item_category": category, "item_id": rng.randint(1, 4)}
                    | {
                        "customer_id": (
                            rng.randint(8, 10) if index < 2 else 8 + index % 3
                        )
                    }
                    | {
                        "qty_pog_limit": rng.choice([12.0, 24.0]),
                        "ship_id": rng.randint(1, 2),
                    }
                    | {"visit_date": rng.choice(DATE_FORMS)(visit)}
                    | {
                        "postal_code": f"{line_zip:05}"
                        + rng.choice(["", "-1234", "1234"])
                    }
                )
        planned += [
            {
                "address1": address,
                "postal_code": f"{zip_code:05}",
                "visit_date": "4/2/2018 9:30:00",
            }
            | {
                "item_category": category,
                "item_id": item_id,
                "customer_id": 8 + index % 4,
            }
            | {"qty_pog_limit": 12.0, "unit_price": 9.99, "ship_id": 1}
            for item_id, category in enumerate([*CATEGORIES, "TOYS"])
        ]
        if index != 13:
            site_type = {10: "new", 18: None, 19: "lone"}.get(
                index, ["fuel", "kiosk"][index % 2]
            )
            directory_zip = None if index == 20 else f"{ZIPS[index % 3]:05}"
            directory.append(
                {"address1": address, "zip_code": directory_zip, "site_type": site_type}
            )
            directory[-1] |= {} if index == 22 else location | {"latitude": nan}

    lines += _edge_case_lines() + [dict(row) for row in rng.sample(lines, 25)]
    planned += [planned[6] | overrides for overrides in _PLANNED_EDGE_CASES]
    rng.shuffle(lines)
    directory.append(
        {"address1": "NEVER VISITED", "zip_code": "02134", "site_type": "fuel"}
    )
    tables = {
        "visit_items": lines,
        "planned_items": planned,
        "store_directory": directory,
    }
    return tables | area_tables()


_PLANNED_EDGE_CASES = [
    {},
    {"unit_price": 99.0},
    {"visit_date": "2017-11-01"},
    {"visit_date": "1/1/2017"},
    {"visit_date": "n/a"},
    {"address1": None},
    {"address1": "NEW STORE"},
    {"item_id": None},
    {"item_id": 50, "customer_id": None},
    {"item_id": 51, "item_category": None},
    {"item_id": 52, "unit_price": nan},
    {"item_id": 53, "postal_code": "12-34"},
]


def _edge_case_lines():
    noon = datetime(2017, 7, 1, 12)
    edge_cases = [
        *(
            {name: None}
            for name in ("address1", "customer_id", "item_category", "qty_d")
        ),
        *(
            {name: None}
            for name in ("address3", "duration", "pog_version_timestamp", "visit_date")
        ),
        *({UNIT_LOSS: value} for value in (nan, inf, -inf, -0.0)),
        *(
            {"visit_date": text}
            for text in ("", "n/a", "2018-02-30 09:15:00", "7/1/2017")
        ),
        *(
            {"creation_date": text}
            for text in ("13/45/2017", "0000-00-00 00:00:00", "2017-07-01")
        ),
        *(
            {"postal_code": text}
            for text in ("", "12-34", "Z9Q 4X7", "707", "00000", "-1234")
        ),
        {"address1": "1 elm st"},
        {"address1": "1 ELM ST "},
        {"address3": "Y", "duration": 5, "dist_customer_id": 3},
        {"address2": "note " * 800, "address3": "note " * 800},
        {"pog_version_timestamp": noon + timedelta(milliseconds=999)},
        {"pog_version_timestamp": noon - timedelta(milliseconds=1)},
    ]
    return [
        *(line(visit=noon, **overrides) for overrides in edge_cases),
        line(visit=noon, gap=0.9),
        line(visit=noon, gap=-0.1),
        line(visit=datetime(2017, 12, 1), item_category="WINTER WEAR", customer_id=77),
        line(visit=datetime(2017, 12, 29), item_category="WINTER WEAR", customer_id=77),
        line(visit=datetime(2018, 2, 28), item_category="WINTER WEAR", customer_id=77),
        line(visit=datetime(2018, 3, 11, 2, 30), gap=1),
        line(visit=datetime(2017, 11, 5, 1, 30), gap=1),
    ]
