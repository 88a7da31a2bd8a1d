"""Tests for incident log reports, using cases small enough to verify by hand."""

from rackwatch.operators.incident_log import (
    find_abandoned_incidents,
    find_flapping_servers,
    compute_hourly_load,
    find_lifecycle_violations,
)
from rackwatch.operators.incident_overlaps import (
    find_cascades,
    rank_servers_by_incident_time,
    find_incident_storms,
)
from tests.builders import at, frame, make_logged_event
from tests.compare import rows_of


def make_incident_events(incident_id, start, end, **overrides):
    return [
        make_logged_event(incident_id, start, **overrides),
        make_logged_event(incident_id, end, "RECOVERY_STARTED", **overrides),
    ]


def make_incident_log(spark, *incidents):
    """Build an incident log with the events in reverse order and each one duplicated."""
    return frame(
        spark,
        [event for events in incidents for event in events][::-1] * 2,
        "incident_log",
    )


def test_close_requires_prior_recovery_unless_timed_out(spark):
    valid_events = [
        *make_incident_events("sound", 0, 5),
        make_logged_event("sound", 5, "CLOSED"),
    ]
    timed_out_events = [
        make_logged_event("timed out", 0),
        make_logged_event("timed out", 9, "CLOSED", rack_id="UNKNOWN"),
    ]
    violations_df = find_lifecycle_violations(
        make_incident_log(
            spark,
            valid_events,
            timed_out_events,
            [make_logged_event("lost", 0, "CLOSED")],
        )
    )
    assert {row[:3] for row in violations_df.collect()} == {
        ("lost", "no_opening", 1),
        ("lost", "close_without_recovery", 1),
    }


def test_unclosed_incident_is_abandoned_only_if_it_has_a_successor(spark):
    events_df = make_incident_log(
        spark,
        make_incident_events("first", 0, 50),
        make_incident_events("second", 40, 60),
        make_incident_events("other", 1, 2, server_id="B"),
    )
    (abandoned,) = find_abandoned_incidents(events_df).collect()
    assert (abandoned.incident_id, abandoned.successor_id, abandoned.gap_seconds) == (
        "first",
        "second",
        -10,
    )


def test_one_hour_burst_window_is_end_exclusive(spark):
    opened_events = [
        [make_logged_event(str(seconds), seconds)] for seconds in (0, 1, 3600, 3600)
    ]
    (server,) = rows_of(find_flapping_servers(make_incident_log(spark, *opened_events)))
    assert (server["opened_count"], server["max_burst"], server["burst_start"]) == (
        4,
        3,
        at(1),
    )


def test_incident_is_active_in_every_hour_it_overlaps(spark):
    hours = rows_of(
        compute_hourly_load(
            make_incident_log(spark, make_incident_events("long", 0, 5400))
        ).orderBy("hour_start")
    )
    assert [
        (hour["hour_start"], hour["active_count"], hour["opened_count"])
        for hour in hours
    ] == [
        (at(-1800), 1, 1),
        (at(1800), 1, 0),
        (at(5400), 1, 0),
    ]


def test_adjacent_intervals_merge_into_one_storm(spark):
    intervals = {"A": (0, 10), "B": (10, 20), "C": (20, 30), "D": (31, 40)}
    (storm,) = rows_of(
        find_incident_storms(
            make_incident_log(
                spark,
                *(
                    make_incident_events(server_id, *interval, server_id=server_id)
                    for server_id, interval in intervals.items()
                )
            )
        )
    )
    assert (storm["storm_end"], storm["server_count"], storm["peak_concurrent"]) == (
        at(30),
        3,
        2,
    )


def test_overlapping_incident_time_is_not_double_counted(spark):
    events_df = make_incident_log(
        spark,
        make_incident_events("a", 0, 100),
        make_incident_events("b", 10, 20),
        make_incident_events("c", 90, 110),
        make_incident_events("d", 200, 205),
    )
    assert rank_servers_by_incident_time(events_df).select(
        "troubled_seconds", "incident_count"
    ).collect() == [(115, 4)]


def test_cascade_links_types_within_a_server_and_servers_within_a_rack(spark):
    events_df = make_incident_log(
        spark,
        make_incident_events("overload", 0, 10, server_id="A"),
        make_incident_events(
            "heat", 10, 20, server_id="A", incident_type="OVERHEATING"
        ),
        make_incident_events(
            "neighbour's heat", 15, 30, server_id="B", incident_type="OVERHEATING"
        ),
        make_incident_events(
            "unrelated", 0, 30, server_id="C", incident_type="DISK_SATURATION"
        ),
    )
    assert {row[0]: row[1:] for row in find_cascades(events_df).collect()} == {
        "overload": ("overload", 3, 2),
        "heat": ("overload", 3, 2),
        "neighbour's heat": ("overload", 3, 2),
        "unrelated": ("unrelated", 1, 1),
    }
