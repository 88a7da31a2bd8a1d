"""Data sinks: idempotent table writers and Kafka topics."""
