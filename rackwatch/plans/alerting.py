"""Alerting jobs: streaming incident detection, batch reprocessing, and the end-to-end monitoring service."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rackwatch.functions.sql import columns, literal
from rackwatch.functions.times import MINUTE, TEN_MINUTES, timestamp_literal, slot_start
from rackwatch.operators import incident_views
from rackwatch.operators.bands import compute_band_counters
from rackwatch.operators.decoding import decode_readings
from rackwatch.operators.incidents import trace_incidents
from rackwatch.operators.validation import valid_readings, with_validity_flag
from rackwatch.operators.windows import STANDARD_REPORTS
from rackwatch.rules import INACTIVITY_TIMEOUT, get_required_fields
from rackwatch.schema import INCIDENT_EVENT_FIELDS, OPENED, READING_FIELDS, RECORD_KEY
from rackwatch.service import TopicService
from rackwatch.sinks.tables import SnapshotTable
from rackwatch.sources.replay import Replay
from rackwatch.sources.tables import StoredTables
from rackwatch.sources.topics import EARLIEST, STORED_TOPIC, StartingOffsets
from rackwatch.storage import Folder, resolve_output_folder
from rackwatch.streaming.alert_ledger import AlertSettings, sweep_incidents
from rackwatch.streaming.alerts import alert_job

_MIDNIGHT = datetime(2026, 11, 18, tzinfo=UTC)


def detect_incidents_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit incident events from the validated stream, with confirmation, hysteresis and a single notification."""
    tables = StoredTables(spark, data_dir)
    job = alert_job(
        tables.valid_stream(),
        resolve_output_folder(spark, output),
        AlertSettings(tables.rules()),
    )
    return (
        job.catch_up()
        .read("incident_events")
        .select("reading_id", *INCIDENT_EVENT_FIELDS)
    )


def detect_incidents_with_timeouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    timeout: timedelta = INACTIVITY_TIMEOUT,
    clock_lead: timedelta | None = None,
) -> DataFrame:
    """Detect incidents on the stream, and close those whose server has been inactive for `timeout`.

    Inactivity is measured relative to the latest reading. Set `clock_lead` if the job runs repeatedly.
    """
    tables = StoredTables(spark, data_dir)
    settings = AlertSettings(tables.rules(), timeout, clock_lead=clock_lead)
    job = alert_job(
        tables.valid_stream(), resolve_output_folder(spark, output), settings
    )
    return (
        job.catch_up()
        .read("incident_events")
        .select("reading_id", *INCIDENT_EVENT_FIELDS, "timed_out")
    )


def incident_stream_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = _MIDNIGHT,
) -> DataFrame:
    """Detect incidents in two runs, restarting at event time `cut`. The runs share only the output folder."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    settings = AlertSettings(tables.rules())
    replay = _split_into_deliveries(tables, settings, cut, folder)
    for run_no in (1, 2):
        replay.deliver(run_no)
        readings = replay.stream().withColumns(columns(run_no=literal(run_no)))
        job = alert_job(
            readings, folder, settings, ids=("reading_id", "run_no")
        ).catch_up()
    return job.read("incident_events").select(
        "reading_id", *INCIDENT_EVENT_FIELDS, "run_no"
    )


def incidents_in_arrival_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay readings in arrival order and alert on each delivery immediately, without waiting for late data."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    settings = AlertSettings(tables.rules())
    readings = tables.valid_stream().select(
        "reading_id", "received_at", *get_required_fields(settings.rules)
    )
    replay = Replay.by_arrival(readings, folder / "deliveries")
    job = alert_job(
        replay.stream(), folder, settings, ids=("reading_id", "delivery_start")
    )
    replay.feed(job.start())
    return job.read("incident_events").select(
        "delivery_start", "reading_id", *INCIDENT_EVENT_FIELDS
    )


def incidents_with_hold_back(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_back: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Replay readings in arrival order, buffering each for `hold_back` before alerting to allow for late data.

    `released_in` is the start of the delivery that released the reading from the buffer, or null for the final flush.
    """
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    replay = Replay.by_arrival(
        with_validity_flag(tables.stream("telemetry")), folder / "deliveries"
    )
    job = alert_job(
        replay.stream(), folder, AlertSettings(tables.rules(), hold_back=hold_back)
    )
    replay.feed(job.start())
    released_in = f"{slot_start('released_at', TEN_MINUTES)} AS released_in"
    return (
        job.flush()
        .read("incident_events")
        .selectExpr(released_in, "reading_id", *INCIDENT_EVENT_FIELDS)
    )


def sweep_live_incidents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = _MIDNIGHT,
    clocks_between: Sequence[datetime | str] = ("2026-11-18 00:10:00",),
    clocks_after: Sequence[datetime | str] = (
        "2026-11-18 01:29:55",
        "2026-11-18 01:35:00",
    ),
    timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Detect incidents in two runs, and after each close those whose server is inactive as of the given times.

    Only the sweeps apply timeouts, using persisted state alone. Their close events have the sweep time in `swept_at`.
    """
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    settings = AlertSettings(tables.rules())
    replay = _split_into_deliveries(tables, settings, cut, folder)
    for run_no, sweep_times in enumerate((clocks_between, clocks_after), start=1):
        replay.deliver(run_no)
        job = alert_job(replay.stream(), folder, settings).catch_up()
        for sweep_time in sweep_times:
            sweep_incidents(folder, sweep_time, AlertSettings(settings.rules, timeout))
    return job.read("incident_events").select(
        "reading_id", *INCIDENT_EVENT_FIELDS, "swept_at"
    )


def history_to_live_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap alert state from historical readings, continue on the topic, and return the live events.

    Both phases write to one table, where historical rows have a null `partition_id` and the reading ID as `msg_offset`.
    `carried_over` is true if a historical reading opened the event's incident.
    """
    tables = StoredTables(spark, data_dir)
    record_key_exprs = ["bigint(NULL) AS partition_id", "reading_id AS msg_offset"]
    history = tables.valid_readings().selectExpr(*record_key_exprs, *READING_FIELDS)
    live = valid_readings(decode_readings(tables.stream(STORED_TOPIC)))
    job = alert_job(
        live,
        resolve_output_folder(spark, output),
        AlertSettings(tables.rules()),
        RECORD_KEY,
        history,
    )
    events = job.catch_up().read("incident_events")
    join_keys = ["incident_id", "server_id", "incident_type"]
    live_events = events.filter("partition_id IS NOT NULL")
    opened_live = live_events.filter(f"event_type = '{OPENED}'").selectExpr(
        *join_keys, "true AS opened_live"
    )
    return live_events.join(opened_live, join_keys, "left").selectExpr(
        *RECORD_KEY, *INCIDENT_EVENT_FIELDS, "opened_live IS NULL AS carried_over"
    )


def incident_records_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one record per incident, so later readings update it instead of raising duplicate alerts."""
    tables = StoredTables(spark, data_dir)
    settings = AlertSettings(tables.rules(), keep_records=True)
    return (
        alert_job(tables.valid_stream(), resolve_output_folder(spark, output), settings)
        .catch_up()
        .read("incident_records")
    )


def topic_to_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the alerting job end to end, from raw topic records to the notification outbox."""
    settings = AlertSettings(
        StoredTables(spark, data_dir).rules(), keep_notifications=True
    )
    job = (
        TopicService(spark, data_dir, STORED_TOPIC, EARLIEST, output)
        .monitor(alerts=settings)
        .catch_up()
    )
    output_columns = [
        "incident_id",
        "timestamp",
        "server_id",
        "rack_id",
        "event_type",
        "current_value",
        "message",
    ]
    return job.read("notifications").select(
        *RECORD_KEY, "incident_type", *output_columns
    )


def fleet_monitoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: StartingOffsets = EARLIEST,
) -> DataFrame:
    """Run the full monitoring service on the topic and return row counts for its seven output tables."""
    settings = AlertSettings(
        StoredTables(spark, data_dir).rules(), keep_notifications=True
    )
    job = (
        TopicService(spark, data_dir, STORED_TOPIC, start, output)
        .monitor(STANDARD_REPORTS, settings)
        .catch_up()
    )
    counts = (
        job.read(name).selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name in job.tables
    )
    return reduce(DataFrame.union, counts)


def incident_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all incident events from historical readings, exactly as the streaming job would emit them."""
    tables = StoredTables(spark, data_dir)
    rules = tables.rules()
    return incident_views.incident_events(
        trace_incidents(tables.valid_timeline(), rules), rules
    )


def incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted operator message for each incident event."""
    return incident_events(spark, data_dir).select(
        "reading_id", "incident_type", "event_type", "message"
    )


def incident_replay_numbered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess historical readings with fleet-wide incident numbering. A rerun overwrites the table."""
    tables = StoredTables(spark, data_dir)
    rules = tables.rules()
    numbered_trace = incident_views.assign_fleet_incident_numbers(
        trace_incidents(tables.valid_timeline(), rules), rules
    )
    table = SnapshotTable(resolve_output_folder(spark, output) / "incident_events")
    table.replace(incident_views.incident_events(numbered_trace, rules))
    return table.read()


def incident_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alert state per server and rule, for a status dashboard."""
    tables = StoredTables(spark, data_dir)
    return incident_views.get_current_states(
        trace_incidents(tables.valid_timeline(), tables.rules())
    )


def stale_incident_closures(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = None,
    timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Emit close events for open incidents whose servers have stopped reporting."""
    tables = StoredTables(spark, data_dir)
    return incident_views.build_timeout_events(
        tables.valid_timeline(), tables.rules(), clock, timeout
    )


def alert_band_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold band and confirmation counters per reading and rule, to explain alert decisions."""
    tables = StoredTables(spark, data_dir)
    return compute_band_counters(tables.valid_timeline(), tables.rules())


def _split_into_deliveries(
    tables: StoredTables, settings: AlertSettings, cut: datetime, folder: Folder
) -> Replay:
    """Build a replay with valid readings before `cut` in delivery 1 and the rest in delivery 2."""
    readings = tables.valid_stream().select(
        "reading_id", *get_required_fields(settings.rules)
    )
    return Replay(
        readings,
        f"if(event_time < {timestamp_literal(cut)}, 1, 2)",
        folder / "deliveries",
    )
