"""Tests for Spark session configuration and concurrent job execution."""

from types import SimpleNamespace

import pytest

from skyledger import session


def test_explicit_config_overrides_recommended_defaults(spark):
    configured_session = session.build_session(
        SimpleNamespace(getOrCreate=spark.newSession)
    )
    assert configured_session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    assert (
        configured_session.conf.get("spark.sql.session.timeZone")
        == "America/Los_Angeles"
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert session.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.map_concurrently(spark, lambda n: 1 / n, [1, 0])
