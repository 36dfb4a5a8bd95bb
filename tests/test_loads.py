"""Tests for the jobs that write to the warehouse."""

from datetime import date, datetime

import pytest

from aftercast.errors import InputError
from aftercast.operators.dimension import review_queue
from aftercast.operators.fact import build_fact
from aftercast.plans import loads
from aftercast.plans.dimension_sync import run_dimension_sync
from aftercast.plans.fact_refresh import FACT, run_fact_refresh, store_fact
from aftercast.plans.routes import read_stored_inputs
from aftercast.plans.warehouse import ACTUALS, DIMENSION, MARKETING, Warehouse
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    Stopped,
    actual,
    cells,
    dimension_row,
    fed,
    full_year,
    group,
    marketing,
    numbered,
    collect_sorted_rows,
    sheet,
    stop_at_commit,
)


@pytest.fixture
def warehouse(build, tmp_path):
    return lambda **table_rows: Warehouse(build.tables(**table_rows), tmp_path)


def test_actuals_are_upserted_unless_stored_row_is_newer(warehouse):
    stored_rows = [
        actual(" old", 1.0),
        actual("OLD", 2.0),
        actual("New", 3.0, day=9),
        actual(None, 4.0),
    ]
    feed_rows = [
        fed(1, "Old", 10.0),
        fed(2, "New", 20.0),
        fed(3, "Added", 30.0),
        fed(4, text="?"),
    ]
    wh = warehouse(actuals_monthly=stored_rows, actuals_feed=feed_rows)
    for _ in range(2):
        assert loads.load_actuals(wh) == ["2026-06"]
        assert collect_sorted_rows(
            wh.read(ACTUALS), "product_code", "actuals", "load_batch_id"
        ) == [
            ("ADDED", 30.0, "batch 5"),
            ("New", 3.0, "batch 9"),
            ("OLD", 10.0, "batch 5"),
            (None, 4.0, "batch 2"),
        ]
        assert collect_sorted_rows(wh.store.read(loads.REJECTED_ACTUALS), "row_id") == [
            (4,)
        ]


def test_incremental_load_is_atomic_and_rewrites_only_affected_partitions(warehouse):
    loads.load_actuals(
        warehouse(actuals_monthly=[actual(month=MAY), actual(month=None)])
    )
    wh = warehouse(actuals_feed=[fed(2, value=99.0, day=6)])
    rows_before = collect_sorted_rows(wh.read(ACTUALS))
    may_files = wh.store.read(ACTUALS, ["2026-05"]).inputFiles()
    with stop_at_commit(1), pytest.raises(Stopped):
        loads.load_actuals(wh)
    assert collect_sorted_rows(wh.read(ACTUALS)) == rows_before
    loads.load_actuals(wh)
    assert collect_sorted_rows(wh.read(ACTUALS), "month_start", "actuals") == [
        (MAY, 12.0),
        (JUNE, 99.0),
        (None, 12.0),
    ]
    assert wh.store.read(ACTUALS, ["2026-05"]).inputFiles() == may_files


def test_initial_loads_do_not_require_existing_tables(build, tmp_path):
    wh = Warehouse(
        build.tables().replacing(actuals_monthly=None, product_catalog=None), tmp_path
    )
    loads.load_actuals(wh)
    assert collect_sorted_rows(wh.read(ACTUALS), "product_code", "actuals") == [
        ("G1", 12.0)
    ]
    assert collect_sorted_rows(loads.load_catalog(wh), "group_key", "load_action") == [
        ("G1", "inserted")
    ]


def test_catalog_is_upserted_by_product_and_bu(warehouse):
    master_rows = [
        group("g1", "Early", "D200"),
        group("g1", "Late", "Division"),
        group("G2"),
        group(None),
    ]
    wh = warehouse(
        product_catalog=[group(), group(bu="D200"), group(bu="DIVISION")],
        catalog_master=numbered(master_rows),
    )
    catalog_df = loads.load_catalog(wh)
    assert collect_sorted_rows(
        catalog_df, "group_key", "business_unit_code", "sku_list", "load_action"
    ) == [
        ("G1", "D100", "S1", "kept"),
        ("G2", "D100", "S1", "inserted"),
        ("g1", "D200", "Late", "updated"),
    ]
    assert collect_sorted_rows(
        loads.load_catalog(wh).drop("load_action")
    ) == collect_sorted_rows(catalog_df.drop("load_action"))
    assert collect_sorted_rows(
        wh.store.read(loads.REJECTED_CATALOG_ROWS), "row_id"
    ) == [(4,)]


def test_resubmitted_snapshot_overwrites_only_its_partition(warehouse):
    def load_and_summarize(*lines):
        wh = warehouse(marketing_sheet=lines)
        loads.load_snapshots(wh, loads.read_sheet_lines(wh))
        sheet_counts_df = wh.store.read(loads.SNAPSHOTS).groupBy("sheet_id").count()
        return collect_sorted_rows(sheet_counts_df), collect_sorted_rows(
            wh.store.read(loads.REJECTED_SHEETS), "sheet_id", "status"
        )

    first_result = load_and_summarize(
        *sheet(1, full_year(), APRIL), *sheet(2, full_year()), *sheet(3, [cells("Jun")])
    )
    assert first_result == ([(1, 12), (2, 12)], [(3, "missing_months")])
    assert load_and_summarize(*sheet(4, full_year())) == ([(1, 12), (4, 12)], [])


def test_sheets_replace_only_plan_year_forecast(warehouse):
    prior_december = date(2025, 12, 1)
    wh = warehouse(
        marketing_forecast=[
            marketing("Stored", month=month) for month in (prior_december, JUNE, None)
        ],
        marketing_sheet=sheet(1, [*full_year(year="FY25"), cells("May", "Sheet")]),
    )
    loads.load_snapshots(wh, loads.read_sheet_lines(wh, "2026-08"))
    loads.adopt_plan_year(wh, 2026)
    assert wh.store.parts(loads.SNAPSHOTS) == ["2026-08"]
    assert collect_sorted_rows(
        wh.read(MARKETING), "forecast_month", "product_code_raw"
    ) == [
        (prior_december, "Stored"),
        (MAY, "Sheet"),
        (None, "Stored"),
    ]


def test_snapshot_month_override_rejects_sheets_from_multiple_months(warehouse):
    wh = warehouse(
        marketing_sheet=[*sheet(1, full_year(), MAY), *sheet(2, full_year())]
    )
    with pytest.raises(InputError, match="sent in 2026-05, 2026-06"):
        loads.read_sheet_lines(wh, "2026-08")


def test_rejects_plan_year_missing_from_sheets(warehouse):
    wh = warehouse()
    with pytest.raises(InputError, match="no row of plan year 2025"):
        loads.dry_run_sheets(loads.read_sheet_lines(wh), plan_year=2025)
    loads.load_snapshots(wh, loads.read_sheet_lines(wh))
    with pytest.raises(InputError, match="no row of plan year 2025"):
        loads.adopt_plan_year(wh, 2025)


def test_fact_refresh_picks_up_changes_loaded_by_other_jobs(warehouse):
    table_rows = {
        "marketing_forecast": [marketing(month=month) for month in (APRIL, MAY, JUNE)]
    }
    wh = warehouse(**table_rows, catalog_master=numbered([group(units="dollars")]))
    store_fact(wh)
    april_files = wh.store.read(FACT, ["2026-04"]).inputFiles()
    loads.load_actuals(warehouse(actuals_feed=[fed(2, value=77.0, text="2026-05-01")]))

    assert run_fact_refresh(wh) == ["2026-05", "2026-06"]
    assert collect_sorted_rows(wh.store.read(FACT, ["2026-05"]), "actuals") == [(77.0,)]
    assert collect_sorted_rows(wh.store.read(FACT)) == collect_sorted_rows(
        build_fact(read_stored_inputs(wh))
    )
    assert wh.store.read(FACT, ["2026-04"]).inputFiles() == april_files

    loads.load_catalog(wh)
    run_fact_refresh(wh)
    assert (
        collect_sorted_rows(wh.store.read(FACT), "marketing_fcast") == [(1000.0,)] * 3
    )


def test_fact_refresh_interrupted_after_load_completes_on_rerun(warehouse):
    wh = warehouse(
        marketing_forecast=[marketing(), marketing(month=MAY)],
        actuals_feed=[fed(1, value=30.0)],
    )
    store_fact(wh)
    may_files = wh.store.read(FACT, ["2026-05"]).inputFiles()
    with stop_at_commit(2), pytest.raises(Stopped):
        run_fact_refresh(wh)
    assert run_fact_refresh(wh) == ["2026-06"]
    fact_df = wh.store.read(FACT)
    assert collect_sorted_rows(
        fact_df, "month_start", "actuals", "marketing_abs_error"
    ) == [
        (MAY, 0, 10),
        (JUNE, 30, 20),
    ]
    assert wh.store.read(FACT, ["2026-05"]).inputFiles() == may_files


def test_dimension_sync_previews_then_updates_only_approved_products(warehouse):
    product_codes = ("Drifted", "Excluded", "Multi")
    master_rows = [
        *(group(code, "new") for code in product_codes),
        group("Multi", bu="D300"),
        group("Fresh"),
    ]
    wh = warehouse(
        catalog_master=numbered(master_rows),
        dim_product=[dimension_row(code) for code in product_codes],
        sync_exclusions=[(" excluded", "on hold")],
    )
    run_time, store = datetime(2026, 7, 10), wh.store

    assert run_dimension_sync(wh, run_time, apply=False) is None
    assert DIMENSION not in store.tables()
    preview_tables = ("sync_preview", "sync_safe_additions", "sync_multi_bu_products")
    assert [
        collect_sorted_rows(store.read(name), "product_code") for name in preview_tables
    ] == [
        [("Drifted",)],
        [("FRESH",)],
        [("MULTI",)],
    ]

    assert collect_sorted_rows(
        run_dimension_sync(wh, run_time), "product_code", "sku_list", "updated_at_utc"
    ) == [
        ("Drifted", "NEW", run_time),
        ("Excluded", "S1", None),
        ("Multi", "S1", None),
    ]
    assert [
        collect_sorted_rows(store.read(f"sync_{suffix}"), "sku_list")
        for suffix in ("before", "after")
    ] == [
        [("S1",)],
        [("NEW",)],
    ]
    assert collect_sorted_rows(
        store.read("sync_summary"), "approved_rows", "excluded_products"
    ) == [(1, "Excluded")]
    post_sync_queue_df = review_queue(
        *wh.read_each("catalog_master", DIMENSION, "sync_exclusions")
    )
    assert post_sync_queue_df.filter("approved").isEmpty()
