"""Sensor health jobs: check that readings are physically plausible, even when no threshold is breached."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators import sensors
from rackwatch.sources.tables import StoredTables


def operating_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all ten metrics into operating bands and count readings per rack."""
    return sensors.count_by_operating_band(
        StoredTables(spark, data_dir).valid_readings()
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each server for positive load/power, load/temperature and temperature/fan speed correlations."""
    return sensors.compute_correlations(StoredTables(spark, data_dir).valid_readings())


def step_continuity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible jumps in CPU load or temperature between a server's consecutive readings."""
    return sensors.find_sensor_jumps(StoredTables(spark, data_dir).valid_timeline())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hardware sensors stuck at a constant value, which pass validation and can mask an incident."""
    return sensors.find_flatlines(StoredTables(spark, data_dir).valid_timeline())


def baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their server's baseline."""
    tables = StoredTables(spark, data_dir)
    return sensors.find_outliers(tables.valid_timeline(), tables.rules())


def cooling_fault_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's expected temperature from load, and the residuals that indicate a cooling fault."""
    return sensors.compute_cooling_residuals(
        StoredTables(spark, data_dir).valid_timeline()
    )
