"""Build a copy of the test tables with deliberately dirty data. All added rows are synthetic."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from aftercast.sources.schemas import DATE_COLUMNS, SCHEMAS
from tests.support import (
    JUNE,
    MAY,
    NAN,
    NBSP,
    actual,
    cells,
    dimension_row,
    fed,
    full_year,
    group,
    marketing,
    marketing_pull_row,
    sheet,
    stat,
)

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ACCENTED = "\N{LATIN SMALL LETTER E WITH ACUTE}clair"

_GROUPS = [
    group("Odd", f" o1 ||O2|o1|{ACCENTED}"),
    group("Odd", "O3", marketing_manager=None),
    group("Odd", "O4", product_family=None),
    group(f"odd{NBSP}", "O5", marketing_manager=" ", product_family="family "),
    group("Linked", "O2|L1", units=" Dollars"),
    group("Boxes", "B1", units="boxes"),
    group("No units", "B2", units=None),
    group(" ", "BLANK"),
    group("Unnamed", "U1", bu="D777", business_unit_name=None),
    group("Renamed", "R1", bu="Division", business_unit_name="Division"),
    group("Shouted", "R2", bu="DIVISION"),
    group("Negative", "N1"),
    group("Nothing", "Z1"),
    group("Bystander", "Total Casework", bu="D200"),
]
_SKUS = [
    f"{WIDE_SPACE}o1",
    "O2",
    "O3",
    "O4",
    "O5",
    "B1",
    "B2",
    "BLANK",
    "",
    ACCENTED,
    "NAMELESS",
]
_CASEWORK_LOCATIONS = [" loc1020", "Loc1080", "Loc9", None]

_EXTRA_ROWS = {
    "product_catalog": _GROUPS + _GROUPS[:1],
    "catalog_master": [
        *_GROUPS,
        group(None, "NAMELESS"),
        group("No BU", bu=None),
        group("No list", None),
        group("Twice", "T1", bu="Division"),
        group(" twice", "T2", bu="d200"),
        group("Everywhere", "E1"),
        group("Everywhere", "E1", bu=""),
    ],
    "dim_product": [
        dimension_row("odd", "O1", product_family=""),
        dimension_row(" ODD", "O5", bu=None),
        dimension_row("Twice", "t2", bu="DIVISION"),
        dimension_row("Negative", "N1", units=None),
    ],
    "sync_exclusions": [
        {"product_code": name} for name in (None, " negative", "NEGATIVE")
    ],
    "marketing_forecast": [
        *(
            marketing(sku, month=month)
            for sku in _SKUS
            for month in (MAY, date(2026, 6, 30))
        ),
        *(
            marketing("total casework", bu="D200", location_code=location)
            for location in _CASEWORK_LOCATIONS
        ),
        marketing("O1", NAN, forecast_dollars=NAN),
        marketing("O1", None, forecast_dollars=None),
        marketing("O1", geography=" Americas"),
        marketing("U1", bu="D777"),
        marketing("R1", bu="Division"),
        marketing("R1", bu="d200"),
        marketing("R2", bu="division"),
        marketing("N1", -0.25),
        marketing("Z1", 0.0),
        marketing("eclaire"),
    ],
    "marketing_pull": [
        *(marketing_pull_row(sku, 7.0) for sku in _SKUS),
        *(
            marketing_pull_row("O1", text=text)
            for text in ("2026-06-31", "2026-6-1", f"{NBSP}2026-06-02")
        ),
        marketing_pull_row("O1", text="2026-06-01 24:00:00"),
    ],
    "stats_forecast": [
        stat("ODD", None, model=" blend"),
        stat("ODD", 5.0, model="ETS", recommended_model=True),
        stat("odd", 4.0, MAY, model=None, recommended_model=True, run_id=None),
        stat("odd", 6.0, MAY, model="ETS", recommended_model=True, run_id=7083),
        stat("odd", 9.0, MAY, model="ARIMA", recommended_model=None),
        stat("Linked", NAN),
        stat("Renamed", 10.0, bu=" division"),
    ],
    "actuals_monthly": [
        actual("odd", 30.0),
        actual("ODD ", NAN, date(2026, 6, 15)),
        actual("odd", -3.0, MAY, day=30),
        actual("Renamed", 10.0, bu="Division"),
        actual("Shouted", bu="Division"),
        actual("", bu=""),
    ],
    "actuals_feed": [
        fed(900_001, " odd", 1.0),
        fed(900_002, "Odd", None),
        fed(900_002, "Odd", None),
        fed(900_003, "Odd", 5.0, "2026-05-20 08:00:00"),
        fed(900_004, None),
        fed(900_005, "Odd", text="June"),
        fed(900_006, "Renamed", 4.0, bu="d200"),
    ],
    "marketing_sheet": [
        *sheet(901, full_year(sku="o1") + full_year(sku="O2", location=None), MAY),
        *sheet(
            902,
            [
                *full_year(sku="O1", quantity="1e1"),
                cells("jun ", "O2", "4", location=None),
            ],
        ),
        *sheet(
            903,
            [*full_year(sku="O3", quantity="NaN"), [], cells("Jun")[:6], cells("Qtr1")],
        ),
        *sheet(904, full_year(sku="O1", quantity="99")[:11], date(2026, 7, 1)),
        *sheet(905, [], JUNE),
    ],
}

# Inject nulls only into later months so that earlier months can still pass validation.
_NULLS_START_DATE = date(2025, 10, 1)
_NULLABLE_COLUMNS = {
    "marketing_forecast": list(SCHEMAS["marketing_forecast"]),
    "marketing_pull": list(SCHEMAS["marketing_pull"]),
    "stats_forecast": list(SCHEMAS["stats_forecast"]),
    "actuals_monthly": ["product_code", "bu_code", "month_start", "actuals"],
}


def _inject_dirty_data(table_name, rows, rng):
    for row in rng.sample(rows, len(rows) // 10):
        if (
            row.get(DATE_COLUMNS.get(table_name)) or _NULLS_START_DATE
        ) >= _NULLS_START_DATE:
            row[rng.choice(_NULLABLE_COLUMNS[table_name])] = None
    return rows + rng.sample(rows, len(rows) // 20)


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)
    for table_name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows, extra_rows = source_table.to_pylist(), _EXTRA_ROWS.get(table_name, [])
        if table_name in _NULLABLE_COLUMNS:
            rows = _inject_dirty_data(table_name, rows, rng)
        if table_name == "catalog_master":
            extra_rows = [
                row | {"row_id": 900_000 + i} for i, row in enumerate(extra_rows)
            ]
        rows += extra_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )
