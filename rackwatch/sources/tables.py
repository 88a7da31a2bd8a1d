"""Read tables from a data directory, where each is a Parquet file or folder named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators.ordering import valid_timeline
from rackwatch.operators.validation import valid_readings
from rackwatch.rules import Rules, load_rules
from rackwatch.scaling.timeline import Timeline
from rackwatch.storage import Folder


@dataclass(frozen=True)
class StoredTables:
    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._location(name).pattern)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream. All existing rows arrive in the first micro-batch, so none of them are late."""
        location = self._location(name)
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        pattern = (
            f"{location.pattern[:-1]}[t]" if location.is_file() else location.pattern
        )
        return self.spark.readStream.schema(self.read(name).schema).parquet(pattern)

    def valid_readings(self) -> DataFrame:
        return valid_readings(self.read("telemetry"))

    def valid_timeline(self) -> Timeline:
        return valid_timeline(self.read("telemetry"))

    def valid_stream(self) -> DataFrame:
        return valid_readings(self.stream("telemetry"))

    def rules(self) -> Rules:
        return load_rules(self.read("alert_rules"))

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.data_dir) / f"{name}.parquet"
