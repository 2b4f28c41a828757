"""Tests for running jobs from the command line."""

import pytest

from holdfast import cli, session
from tests.compare import collect_rows


def test_cli_runs_job_with_options(spark, odd_source, tmp_path):
    output = str(tmp_path / "result")
    options = ["--fractions", "0.5", "--discounts", "0.02", "0.04", "--output", output]
    cli.main(["campaigns.policy_profit_interval", odd_source, *options])
    policies = spark.read.parquet(output).select("target_pct", "discount")
    assert sorted(collect_rows(policies)) == [(0.5, 0.02), (0.5, 0.04)]


def test_cli_help_lists_all_jobs():
    usage = cli.build_parser().format_help()
    assert "refresh.refresh_all_marts" in usage
    assert all(name in usage for name in cli.find_jobs())


def test_cli_exits_with_clear_error_on_missing_input(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="rfm failed: the extract features_orders is not at"
    ):
        cli.main(["marts.rfm", str(tmp_path / "absent")])


def test_shuffle_partitions_scale_with_input_unless_overridden(spark, odd_source):
    assert session.estimate_shuffle_partitions(2**40, cores=64) == 8192
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(session.SHUFFLE_PARTITIONS, 3)
    session.configure_shuffle_partitions(isolated_spark, odd_source)
    assert session.get_shuffle_partitions(isolated_spark) == 3
    isolated_spark.conf.unset(session.SHUFFLE_PARTITIONS)
    session.configure_shuffle_partitions(isolated_spark, odd_source)
    assert (
        session.get_shuffle_partitions(isolated_spark)
        == spark.sparkContext.defaultParallelism
    )
