"""Property-based tests of invariants, using rows with low-cardinality keys and many nulls."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aftercast.operators import mapping
from aftercast.operators.fact import FACT_KEY
from aftercast.operators.upsert import upsert_actuals
from aftercast.quality.controls import compute_control_totals
from aftercast.sources.exports import get_latest_actuals
from aftercast.storage import materialize
from tests.support import (
    JUNE,
    MAY,
    NAN,
    actual,
    assert_same_rows,
    fed,
    group,
    marketing,
    numbered,
)

property_test_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def pick(*values):
    return st.sampled_from(values)


def row_lists(row_factory, **column_strategies):
    return st.lists(
        st.builds(row_factory, **column_strategies), min_size=15, max_size=30
    )


BU_CODES = pick("D200", " d200", "Division", "D100", None)
AMOUNTS = pick(1.0, 2.5, -4.0, NAN, None)
DAYS = pick(JUNE, MAY, date(2026, 6, 20), None)
PRODUCTS = pick("A", " a", "B", None)
MONTH_TEXTS = pick("2026-06-01", "2026-05-09", "?")
FEEDS = row_lists(
    fed,
    row_id=st.none(),
    name=PRODUCTS,
    text=MONTH_TEXTS,
    value=AMOUNTS,
    day=pick(1, 2),
)


@property_test_settings
@given(
    rows=row_lists(
        marketing,
        sku=pick("Total Casework", "S1", "s2 ", "", None),
        bu=BU_CODES,
        month=DAYS,
        quantity=AMOUNTS,
        location_code=pick("Loc1020", "loc1080", None),
    ),
    groups=row_lists(
        group,
        name=pick("Artisan Casework", "G1", None),
        skus=pick("S1|S2", "S1||S1", None),
        bu=BU_CODES,
        units=pick("quantity", "Dollars", None),
    ),
)
def test_detail_rows_rollups_and_control_totals_reconcile(build, rows, groups):
    tables = build.table("marketing_forecast", rows), build.table(
        "product_catalog", groups
    )
    mapped_by_key = mapping.map_marketing(*tables).groupBy(*FACT_KEY)
    totals = mapping.roll_up_marketing(*tables).collect()
    assert_same_rows(
        totals, mapped_by_key.agg(F.sum("marketing_fcast"), F.count("*")).collect()
    )

    control_totals = compute_control_totals(*tables).collect()
    skipped_count = sum(
        row.source_rows for row in control_totals if row.outcome == "skipped"
    )
    assert skipped_count == mapping.skipped_marketing(*tables).count()
    assert sum(row.source_rows for row in control_totals) == len(rows)
    assert sum(row.mapped_rows for row in control_totals) == sum(
        row.mapped_rows for row in totals
    )


@property_test_settings
@given(
    stored=row_lists(
        actual, name=PRODUCTS, month=DAYS, value=AMOUNTS, day=pick(1, 2, 3)
    ),
    feed=FEEDS.map(numbered).flatmap(st.permutations),
)
def test_overlapping_upserts_in_any_order_match_single_upsert(build, stored, feed):
    def upsert(target_df, rows):
        return materialize(
            upsert_actuals(
                target_df, get_latest_actuals(build.table("actuals_feed", rows))
            )
        )

    initial_df = build.table("actuals_monthly", stored)
    assert_same_rows(
        upsert(upsert(initial_df, feed[:9]), feed[6:]).collect(),
        upsert(initial_df, feed).collect(),
    )
