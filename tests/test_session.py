"""Tests for temporary session settings, concurrent actions and the shared scratch scope."""

import pytest

from rackwatch.session import default_settings, run_concurrently
from rackwatch.storage import create_scratch_folder, scratch_scope


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_actions_share_caller_scratch_scope(spark):
    with scratch_scope():
        folders = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "concurrent")] * 2
        )
        assert all(folder.exists() for folder in folders)
    assert not any(folder.exists() for folder in folders)


def test_run_concurrently_raises_only_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
