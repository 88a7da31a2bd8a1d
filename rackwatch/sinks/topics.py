"""Write encoded records to Kafka, and incident events to Kafka or the console."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter

from rackwatch.operators.decoding import encode_incident_events
from rackwatch.schema import KAFKA_PREFIX

# Callback that receives the incident events of one micro-batch.
EventSink = Callable[[DataFrame], None]

CONSOLE_ROWS = 20


def to_kafka_records(records: DataFrame) -> DataFrame:
    """Map encoded readings or events to the columns that Spark's Kafka connector expects."""
    return records.selectExpr("topic", "msg_key AS key", "msg_value AS value")


def build_kafka_writer(
    records: DataFrame, bootstrap_servers: str
) -> DataFrameWriter | DataStreamWriter:
    """Return a batch writer to `save()` or a streaming writer to `start()`. Delivery is at least once."""
    kafka_df = to_kafka_records(records)
    writer = kafka_df.writeStream if kafka_df.isStreaming else kafka_df.write
    return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)


def show_events(events: DataFrame, rows: int = CONSOLE_ROWS) -> None:
    """Print up to `rows` events, followed by the number omitted, if any."""
    events.show(rows, truncate=False)
    if (omitted_count := events.count() - rows) > 0:
        print(f"{omitted_count} more events are in the table incident_events")


def event_sink(target: str) -> EventSink:
    """Return a sink that prints events (`console`, `console:<rows>`) or publishes them (`kafka://host:port,...`)."""
    sink_type, _, max_rows = target.partition(":")
    if sink_type == "console":
        return partial(show_events, rows=int(max_rows or CONSOLE_ROWS))
    if target.startswith(KAFKA_PREFIX):
        return lambda events: build_kafka_writer(
            encode_incident_events(events), target.removeprefix(KAFKA_PREFIX)
        ).save()
    raise ValueError(
        f"events can go to 'console' or to '{KAFKA_PREFIX}host:port', not to '{target}'"
    )
