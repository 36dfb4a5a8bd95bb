import json

import pytest

from aftercast import Period
from aftercast.errors import QualityGateError
from aftercast.operators.coverage import source_coverage
from aftercast.operators.fact import build_fact
from aftercast.operators.trend import build_trend, top_products, aggregate_trend_groups
from aftercast.quality import gate
from aftercast.quality.findings import out_of_region_sample
from aftercast.quality.source_checks import check_inputs
from aftercast.quality.trend_checks import check_trend
from aftercast.storage import Store
from tests.support import JUNE, actual, group, marketing, collect_sorted_rows, stat


def failed(results):
    return {row.check_name: row.observed for row in results if not row.passed}


def test_clean_sources_pass_all_twelve_checks(build):
    results = check_inputs(build.inputs(), JUNE).collect()
    assert len(results) == 12 and failed(results) == {}


@pytest.mark.parametrize(
    ("table", "rows", "expected"),
    [
        (
            "marketing_forecast",
            [marketing(location_code=None)],
            {"marketing_key_nulls": 1},
        ),
        (
            "marketing_forecast",
            [marketing(geography=None)] * 3 + [marketing(geography=" americas")],
            {"marketing_duplicate_keys": 2, "marketing_geography_filter_behavior": 3},
        ),
        (
            "actuals_monthly",
            [actual(None)] * 2,
            {"actuals_key_nulls": 2, "actuals_duplicate_keys": 1},
        ),
        (
            "stats_forecast",
            [stat(model=None), stat(), stat(run_id=2)],
            {"stats_key_nulls": 1},
        ),
        (
            "stats_forecast",
            [stat(run_id=None)] * 2 + [stat("")],
            {"stats_duplicate_keys": 1},
        ),
        ("product_catalog", [group(skus=None)], {"catalog_key_nulls": 1}),
    ],
)
def test_invalid_rows_fail_only_the_corresponding_checks(build, table, rows, expected):
    assert (
        failed(check_inputs(build.inputs(**{table: rows}), JUNE).collect()) == expected
    )


def test_empty_sources_fail_only_rows_present_checks(build):
    empty_inputs = build.inputs(
        marketing_forecast=[], product_catalog=[], stats_forecast=[], actuals_monthly=[]
    )
    results = check_inputs(empty_inputs, JUNE).collect()
    assert [("rows_present" in row.check_name, row.passed) for row in results] == [
        (True, False)
    ] * 4


def test_log_writes_check_details_as_nested_json(spark, build, tmp_path):
    inputs = build.inputs(
        marketing_forecast=[marketing(f"S{n}", geography="EMEA") for n in range(20)]
    )
    log = gate.build_log(check_inputs(inputs, JUNE, full_year=True), source="sheet")
    gate.write_log(Store(spark, tmp_path), "checks", log)

    (log_file,) = tmp_path.glob("checks/*/part=2026-06/*.json")
    document = json.loads(log_file.read_text())
    assert [document[name] for name in ("source", *gate.COUNTER_COLUMNS)] == [
        "sheet",
        13,
        2,
        0,
        2,
    ]
    region_details, full_year_details = (
        check["details"] for check in document["checks"] if not check["passed"]
    )
    assert (region_details["out_of_region_rows"], len(region_details["sample"])) == (
        20,
        15,
    )
    assert (full_year_details["incomplete_keys"], len(full_year_details["sample"])) == (
        20,
        15,
    )
    assert document["checks"][0]["details"] == {"rows": 20}


def test_gate_mode_controls_logging_and_raising(spark, build, tmp_path, caplog):
    def write_quality_log(actuals_rows):
        results_df = check_inputs(build.inputs(actuals_monthly=actuals_rows), JUNE)
        return gate.write_log(
            Store(spark, tmp_path), "checks", gate.build_log(results_df)
        )

    critical_log = write_quality_log([actual(None)] * 2)
    gate.enforce_gate(critical_log, gate.OFF)
    assert not caplog.records
    gate.enforce_gate(critical_log, gate.WARN)
    assert [record.levelname for record in caplog.records] == ["ERROR", "WARNING"]
    with pytest.raises(QualityGateError, match="2026-06: actuals_key_nulls$"):
        gate.enforce_gate(critical_log, gate.FAIL)
    gate.enforce_gate(write_quality_log([actual()] * 2), gate.FAIL)


def test_out_of_region_sample_is_independent_of_row_order(build):
    rows = [marketing(f"S{n % 25}", geography=None) for n in range(40)]
    samples = [
        out_of_region_sample(build.table("marketing_forecast", ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    ]
    assert collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])


def test_trend_checks_report_violation_counts(build):
    window = Period.trailing(JUNE, 25)
    inputs = build.inputs(
        marketing_forecast=[marketing(quantity=-0.34)],
        product_catalog=[group(f"G{n}") for n in range(12)],
    )
    trend_df = build_trend(build_fact(inputs))
    trend_with_duplicate_df = trend_df.union(
        trend_df.filter("view_level = 'total' AND forecast_sum > 0")
    )
    top_products_df = top_products(aggregate_trend_groups(build_fact(inputs)), JUNE, 3)
    results = check_trend(
        trend_with_duplicate_df,
        source_coverage(inputs, window),
        top_products_df,
        window,
        2,
    ).collect()
    assert failed(results) == {
        "rolling_window_completeness": 24,
        "source_coverage_by_month": 24,
        "trend_grain_uniqueness": 1,
        "denominator_validity": 15,
        "topn_rank_integrity": 1,
    }
    details = {row.check_name: json.loads(row.details) for row in results}
    assert details["rolling_window_completeness"]["missing_months"][-1] == "2026-05-01"
    assert len(details["source_coverage_by_month"]["issues"]) == 20
    assert len(details["denominator_validity"]["examples"]) == 10
    assert details["topn_rank_integrity"]["over_limit"] == [
        {"units": "quantity", "products": 3}
    ]
