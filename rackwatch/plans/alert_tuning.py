"""Jobs for tuning alert rules and triaging incidents."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators import alert_analysis
from rackwatch.operators.capacity import compute_rack_percentiles
from rackwatch.sources.tables import StoredTables


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate rules on historical readings to compare alert volume before changing the rules."""
    tables = StoredTables(spark, data_dir)
    trials = tables.read("rule_trials").withColumnRenamed("trial_name", "incident_type")
    return alert_analysis.backtest(tables.valid_timeline(), trials).withColumnRenamed(
        "incident_type", "trial_name"
    )


def alert_suppression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how confirmation and deduplication reduce raw threshold breaches to incidents and notifications."""
    tables = StoredTables(spark, data_dir)
    return alert_analysis.compute_suppression_stats(
        tables.valid_timeline(), tables.rules()
    )


def time_in_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each server spends in each alert band, weighted by duration rather than reading count."""
    tables = StoredTables(spark, data_dir)
    return alert_analysis.compute_time_in_bands(tables.valid_timeline(), tables.rules())


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new incident with server and rack statistics from the preceding ten minutes, for triage."""
    tables = StoredTables(spark, data_dir)
    return alert_analysis.get_opening_context(tables.valid_timeline(), tables.rules())


def fault_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules against confirmed faults, reporting detections, detection delay and false positives."""
    tables = StoredTables(spark, data_dir)
    return alert_analysis.evaluate_detection_quality(
        tables.valid_timeline(), tables.rules(), tables.read("fault_labels")
    )


def rack_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each alert metric per rack, to base thresholds on actual load."""
    tables = StoredTables(spark, data_dir)
    return compute_rack_percentiles(tables.valid_readings(), tables.rules())
