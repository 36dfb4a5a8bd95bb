"""Test sketches against exact results and evaluate trained models on holdout months."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from aftercast.analysis import sketches
from aftercast.learning import seasonal, segments, winner_choice
from aftercast.operators.rollups import roll_up_actuals
from aftercast.periods import shift_month
from aftercast.quality.findings import FEED_KEYS
from aftercast.queries import learned
from aftercast.queries.common import (
    HOLDOUT_PERIOD,
    load_product_history,
    read,
    read_feeds,
)
from aftercast.sources import FolderTables
from aftercast.storage import materialize
from tests.support import (
    APRIL,
    JUNE,
    MAY,
    NAN,
    actual,
    assert_same_rows,
    fed,
    marketing,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return materialize(load_product_history(spark, data_dir))


@pytest.fixture(scope="module")
def actuals(spark, data_dir):
    return materialize(roll_up_actuals(read(spark, data_dir, "actuals_monthly")))


def held_out():
    return F.col("month_start") >= F.lit(HOLDOUT_PERIOD.first)


def test_quantile_rank_error_is_within_half_a_percent(spark):
    errors_df = spark.range(1, 60_001, numPartitions=7).selectExpr(
        "DATE '2026-06-01' AS month_start",
        "'quantity' AS units",
        "2.0D AS actuals",
        "2.0D * id AS stats_abs_error",
        "2.0D * (60001 - id) AS marketing_abs_error",
    )
    estimates = sketches.compute_error_quantiles(errors_df).collect()
    assert [row.products for row in estimates] == [60_000, 60_000]
    for row in estimates:
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] / 60_000 == pytest.approx(quantile, abs=0.005)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_cardinalities_are_within_five_percent(spark, request, folder):
    feeds = read_feeds(spark, request.getfixturevalue(folder))
    pairs_by_feed_month = {}
    for key in FEED_KEYS:
        for day, *codes in (
            feeds[key.feed].select(key.day, key.product, "bu_code").collect()
        ):
            cleaned = tuple(code and code.strip().upper() for code in codes)
            for month in (day.replace(day=1), None) if day else ():
                pairs_by_feed_month.setdefault((key.feed, month), []).append(cleaned)
    estimates = sketches.estimate_feed_cardinality(feeds).collect()
    assert len(estimates) == len(pairs_by_feed_month)
    for row in estimates:
        pairs = pairs_by_feed_month[row.feed, row.month_start]
        products = {p for p, _ in pairs} - {None}
        non_null_pairs = {p for p in pairs if None not in p}
        assert row.row_count == len(pairs)
        assert row.approx_products == pytest.approx(len(products), rel=0.05)
        assert row.approx_product_bus == pytest.approx(len(non_null_pairs), rel=0.05)


def test_finds_frequent_key_at_exactly_one_percent_despite_long_tail(build):
    skus = (
        ["just enough"] * 30
        + ["too rare"] * 14
        + [f"S{n}" for n in range(2956)]
        + [None] * 2000
    )
    marketing_df = build.table(
        "marketing_forecast", [marketing(sku, location_code=None) for sku in skus]
    )
    assert collect_sorted_rows(
        sketches.find_frequent_keys(marketing_df.repartition(5))
    ) == [("product", "JUST ENOUGH", 3000, 30)]


def test_challenger_beats_naive_forecast_without_data_leakage(actuals):
    forecast_df = seasonal.build_challenger_forecast(actuals, HOLDOUT_PERIOD)
    challenger_error, naive_error = forecast_df.selectExpr(
        *(
            f"avg(abs(actuals - {name}_fcast) / series_scale)"
            for name in ("challenger", "naive")
        )
    ).first()
    assert challenger_error <= 0.9 * naive_error

    perturbed_df = actuals.withColumn(
        "actuals", F.when(held_out(), -1.0).otherwise(F.col("actuals"))
    )
    perturbed_forecast_df = seasonal.build_challenger_forecast(
        perturbed_df.repartition(5), HOLDOUT_PERIOD
    )
    assert collect_sorted_rows(
        perturbed_forecast_df.drop("actuals")
    ) == collect_sorted_rows(forecast_df.drop("actuals"))


def test_flags_anomalous_actuals_but_not_seasonal_peak(build):
    rng = random.Random(5)

    def sample_seasonal_amount(month):
        return 100 - 60 * math.cos(month.month * math.pi / 6) + rng.gauss(0, 4)

    # Synthetic incoming actuals for June, the seasonal peak; some are deliberately wrong.
    incoming_amounts = {
        "PEAK": 160.0,
        "DOUBLED": 320.0,
        "AVERAGE": 100.0,
        "SIGN": -160.0,
        "BLANK": NAN,
    }
    past_months = [shift_month(JUNE, -lag) for lag in range(1, 31)]
    stored_rows = [
        actual(name, sample_seasonal_amount(month), month)
        for name in incoming_amounts
        for month in past_months
    ]
    stored_rows += [
        actual("DOUBLED", 2000.0, past_months[4]),
        actual("NEW", 5.0, past_months[0]),
    ]
    incoming_rows = [
        actual(name, value)
        for name, value in (incoming_amounts | {"NEW": 500.0}).items()
    ]
    flags_df = seasonal.flag_anomalies(
        *(build.table("actuals_monthly", rows) for rows in (incoming_rows, stored_rows))
    )
    assert collect_sorted_rows(flags_df, "product_key", "verdict", "is_anomaly") == [
        ("AVERAGE", "too_low", True),
        ("BLANK", "missing_amount", True),
        ("DOUBLED", "too_high", True),
        ("NEW", "no_history", False),
        ("PEAK", "ok", False),
        ("SIGN", "too_low", True),
    ]


@pytest.mark.parametrize(
    "factor, least, most",
    [(1, 0, 0.05), (10, 0.95, 1), (0.1, 0.9, 1), (0, 0.9, 1), (-1, 0.9, 1)],
)
def test_anomaly_rate_is_low_for_original_feed_and_high_when_corrupted(
    spark, data_dir, factor, least, most
):
    # Deliberately scale the feed amounts to simulate corruption.
    tables = FolderTables(spark, data_dir)
    feed_df = tables.read("actuals_feed").filter("actuals > 0")
    corrupted_tables = tables.replacing(
        actuals_feed=feed_df.withColumn("actuals", F.col("actuals") * factor)
    )
    flags_df = learned.learned_actuals_anomalies(spark, corrupted_tables).filter(
        "verdict != 'no_history'"
    )
    assert least < flags_df.selectExpr("avg(int(is_anomaly))").first()[0] <= most


def test_stored_amount_affects_expected_actuals_of_later_months_only(spark, build):
    def collect_expected_actuals(may_amount):
        history_rows = [
            actual(value=10.0 + lag % 3, month=shift_month(MAY, -lag))
            for lag in range(20)
        ]
        months = (APRIL, MAY, JUNE)
        tables = build.tables(
            actuals_monthly=[actual(value=may_amount, month=MAY), *history_rows[1:]],
            actuals_feed=[fed(month.month, text=month.isoformat()) for month in months],
        )
        flags_df = learned.learned_actuals_anomalies(spark, tables)
        return collect_sorted_rows(flags_df, "month_start", "expected_actuals", "score")

    baseline = collect_expected_actuals(10.0)
    inflated = collect_expected_actuals(500.0)
    assert_same_rows(baseline[:2], inflated[:2])
    assert inflated[2][1] > baseline[2][1] + 1


def test_anomaly_rate_of_manually_entered_actuals_matches_known_error_rate(
    spark, data_dir
):
    flags_df = learned.keyed_actuals_anomalies(spark, data_dir).filter(
        "score IS NOT NULL"
    )
    assert 0.05 < flags_df.selectExpr("avg(int(is_anomaly))").first()[0] < 0.11


def test_winner_probabilities_beat_base_rate(history):
    train_df = history.filter("winner IN ('Stats Model', 'Marketing')").filter(
        ~held_out()
    )
    base_rate = train_df.selectExpr("avg(int(winner = 'Stats Model'))").first()[0]
    predictions_df = winner_choice.predict_winners(history, HOLDOUT_PERIOD.first)
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df, "stats_won", "stats_probability")
    ).T
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    assert np.mean((probabilities - labels) ** 2) < 0.95 * np.mean(
        (base_rate - labels) ** 2
    )


def test_winner_probability_has_no_leakage_from_current_or_future_outcomes(history):
    def predict_first_month(df):
        predictions_df = winner_choice.predict_winners(df, HOLDOUT_PERIOD.first)
        return (
            predictions_df.filter(F.col("month_start") == F.lit(HOLDOUT_PERIOD.first))
            .drop("stats_won")
            .collect()
        )

    flipped_winner = F.when(
        held_out() & (F.col("winner") == "Marketing"), "Stats Model"
    )
    perturbed_columns = {
        name: F.when(held_out(), 1.0).otherwise(F.col(name))
        for name in ("actuals", "stats_abs_error", "marketing_abs_error")
    }
    perturbed_df = history.withColumns(
        {**perturbed_columns, "winner": flipped_winner.otherwise(F.col("winner"))}
    )
    assert_same_rows(
        predict_first_month(perturbed_df.repartition(3)), predict_first_month(history)
    )


def test_winner_probability_is_half_without_training_rows(history):
    predictions_df = winner_choice.predict_winners(history, date(2000, 1, 1))
    assert collect_sorted_rows(
        predictions_df.select("stats_probability").distinct()
    ) == [(0.5,)]


def test_segments_explain_most_variance_regardless_of_row_order(history):
    segments_df = segments.assign_error_segments(history)
    matrix = np.array(collect_sorted_rows(segments_df, *segments.FEATURES, "segment"))
    points, labels = matrix[:, :-1], matrix[:, -1]

    def compute_inertia(samples):
        return ((samples - samples.mean(axis=0)) ** 2).sum()

    assert set(labels) == set(range(5))
    assert sum(
        compute_inertia(points[labels == label]) for label in range(5)
    ) <= 0.45 * compute_inertia(points)
    assert_same_rows(
        segments.assign_error_segments(history.repartition(7)).collect(),
        segments_df.collect(),
    )


def test_fewer_series_than_segments(history):
    assert segments.assign_error_segments(history.filter("false")).isEmpty()
    single_series_df = history.filter("product = 'Artisan Casework'")
    assert collect_sorted_rows(
        segments.assign_error_segments(single_series_df), "segment"
    ) == [(0,)]
