"""Data sources: the telemetry topic, stored tables, capture files and replays."""
