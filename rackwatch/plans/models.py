"""Jobs that train models on stored readings."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.learning import fits, forecasts, workloads
from rackwatch.sources.tables import StoredTables


def power_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's idle power and watts per percentage point of CPU utilization."""
    return fits.fit_power_model(StoredTables(spark, data_dir).valid_readings())


def thermal_inertia_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly each server's temperature responds to load, to identify poor cooling."""
    return fits.fit_thermal_model(StoredTables(spark, data_dir).valid_readings())


def workload_clusters(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Cluster servers into workload groups based only on resource usage."""
    tables = StoredTables(spark, data_dir)
    return workloads.cluster_workloads(
        tables.valid_readings(), tables.read("servers"), groups
    )


def workload_profile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled servers and predict the workload profiles missing from the inventory."""
    tables = StoredTables(spark, data_dir)
    return workloads.predict_profiles(tables.valid_readings(), tables.read("servers"))


def fault_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on confirmed faults and score each minute of telemetry, as a complement to fixed thresholds."""
    tables = StoredTables(spark, data_dir)
    return forecasts.predict_fault_scores(
        tables.valid_readings(), tables.read("servers"), tables.read("fault_labels")
    )


def critical_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a server will cross a critical threshold in the next minute, before any rule can fire."""
    tables = StoredTables(spark, data_dir)
    return forecasts.predict_critical_risks(
        tables.valid_readings(), tables.read("servers"), tables.rules()
    )
