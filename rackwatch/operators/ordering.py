"""Order each server's readings by event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackwatch.operators.validation import valid_readings
from rackwatch.scaling.timeline import Timeline
from rackwatch.schema import STORED_ORDER

# Input to order-dependent operators: a DataFrame of valid readings, or the result of `valid_timeline`.
Readings = DataFrame | Timeline


def valid_timeline(
    raw_readings: DataFrame, order_by: Sequence[str] = STORED_ORDER
) -> Timeline:
    """Build a timeline of valid readings. Hot key detection runs before validation to avoid reading metric columns."""
    return to_server_timeline(raw_readings, order_by).apply(valid_readings)


def to_server_timeline(
    readings: Readings,
    order_by: Sequence[str] = STORED_ORDER,
    sample: DataFrame | None = None,
) -> Timeline:
    """Build a timeline keyed by server. An existing timeline is returned unchanged, with its own ordering."""
    return (
        readings
        if isinstance(readings, Timeline)
        else Timeline.of(readings, ["server_id"], order_by, sample)
    )
