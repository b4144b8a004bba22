"""Test Spark session defaults that apply for the duration of a load."""

from contextlib import ExitStack

from loadbay.tuning import session_defaults

OPEN_COST_CONF_KEY = "spark.sql.files.openCostInBytes"


def test_user_setting_is_preserved(spark, configure):
    configure({OPEN_COST_CONF_KEY: "1m"})
    with session_defaults(spark, {OPEN_COST_CONF_KEY: "32k"}):
        assert spark.conf.get(OPEN_COST_CONF_KEY) == "1m"
    assert spark.conf.get(OPEN_COST_CONF_KEY) == "1m"


def test_setting_persists_until_all_overlapping_loads_finish(spark):
    with ExitStack() as first_load:
        first_load.enter_context(session_defaults(spark, {OPEN_COST_CONF_KEY: "32k"}))
        with session_defaults(spark, {OPEN_COST_CONF_KEY: "32k"}):
            first_load.close()
            assert spark.conf.get(OPEN_COST_CONF_KEY) == "32k"
    assert spark.conf.get(OPEN_COST_CONF_KEY, None) is None


def test_later_load_does_not_override_active_setting(spark):
    with session_defaults(spark, {OPEN_COST_CONF_KEY: "32k"}), session_defaults(
        spark, {OPEN_COST_CONF_KEY: "64k"}
    ):
        assert spark.conf.get(OPEN_COST_CONF_KEY) == "32k"
