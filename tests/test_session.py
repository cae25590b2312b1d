from contextlib import ExitStack
from threading import Barrier

import pytest

from kerbstone.session import session_settings, run_concurrently

CONF_KEY = "spark.sql.variant.allowDuplicateKeys"


def test_setting_stays_active_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_settings(spark, {CONF_KEY: "true"}))
        second_stack.enter_context(session_settings(spark, {CONF_KEY: "true"}))
        first_stack.close()
        assert spark.conf.get(CONF_KEY) == "true"
    assert spark.conf.get(CONF_KEY, None) is None


def test_explicit_session_config_is_not_overridden(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "999"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(2, timeout=30)

    def wait_and_return(value: str) -> str:
        start_barrier.wait()
        return value

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]


def test_exception_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
