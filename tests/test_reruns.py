"""A ready-made job that is run again on its output takes in the rows added since, and nothing twice."""

from functools import partial

from rackwatch.plans import alerting, windows
from rackwatch.rules import DEFAULT_RULES
from rackwatch.session import run_concurrently
from tests.builders import make_series, write_tables


def test_replays_take_in_added_readings(spark, tmp_path, folder):
    expected = {
        alerting.incident_stream_restart: ("count(*)", 1, 3),
        alerting.incidents_in_arrival_order: ("count(*)", 1, 3),
        alerting.incidents_with_hold_back: ("count(*)", 1, 3),
        windows.rack_window_updates_stream: ("sum(reading_count)", 20, 60),
        windows.server_window_table_upsert: ("sum(reading_count)", 20, 40),
    }

    def measured(job):
        result = job(spark.newSession(), str(tmp_path), (folder / job.__name__).path)
        return result.selectExpr(expected[job][0]).first()[0]

    readings = make_series([95, 95, 60, 60])
    write_tables(tmp_path, alert_rules=[vars(rule) for rule in DEFAULT_RULES])
    for added, place in [(readings[:2], 1), (readings[2:], 2), ([], 2)]:
        write_tables(tmp_path, telemetry=added)
        results = run_concurrently(spark, [partial(measured, job) for job in expected])
        assert results == [figures[place] for figures in expected.values()]
