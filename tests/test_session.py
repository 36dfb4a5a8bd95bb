import pytest

from aftercast.queries.facts import actuals_rollup
from aftercast.session import (
    JOIN_SETTINGS,
    DEFAULT_SETTINGS,
    build_session,
    run_concurrently,
)
from tests.support import settings


def test_default_settings_do_not_override_explicit_config(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    assert spark.conf.get(config_key) == DEFAULT_SETTINGS[config_key]
    with settings(spark, {config_key: "5m"}):
        assert build_session().conf.get(config_key) == "5m"


def test_builtin_query_applies_join_settings_to_new_session(spark, data_dir):
    new_session = spark.newSession()
    override_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    new_session.conf.set(override_key, "7m")
    assert new_session.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None
    actuals_rollup(new_session, data_dir)
    assert {
        key: new_session.conf.get(key) for key in JOIN_SETTINGS
    } == JOIN_SETTINGS | {override_key: "7m"}


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
