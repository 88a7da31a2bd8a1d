"""Analyze overlapping incidents on a server, across a rack, or in cascades that combine both.

Spans are processed with a sweep line, avoiding pairwise joins regardless of how many overlap.
"""

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, explode_rows, to_aliased_columns
from rackwatch.functions.times import micros_between
from rackwatch.operators.incident_log import get_incident_spans
from rackwatch.scaling.components import connected_components, map_to_components
from rackwatch.scaling.intervals import group_overlapping_intervals
from rackwatch.scaling.skew import join_lookup, materialize_if_large
from rackwatch.scaling.timeline import Timeline, highest, forward_fill, total
from rackwatch.schema import UNKNOWN_RACK
from rackwatch.storage import materialize

_HAS_RACK = f"rack_id != '{UNKNOWN_RACK}'"


def count_concurrent_types(events: DataFrame) -> DataFrame:
    """For each ordered pair of types, count incidents of the first that overlap the second on the same server.

    An incident overlaps another type if, among that type's spans starting at or before its end, the
    latest end is at or after its start. Each incident therefore needs only one probe row for each
    other type seen on its server.
    """
    spans = get_incident_spans(events)
    server_types = spans.groupBy("server_id").agg(
        *to_aliased_columns(types="collect_set(incident_type)")
    )
    probes = join_lookup(spans, server_types, ["server_id"]).selectExpr(
        *(
            "server_id",
            "first_event_id",
            "incident_type",
            "started_at",
            "ended_at AS at",
            "true AS asks",
        ),
        "explode(array_remove(types, incident_type)) AS other_type",
    )
    span_starts = spans.selectExpr(
        "server_id",
        "first_event_id",
        "incident_type AS other_type",
        "started_at AS at",
        "false AS asks",
        "ended_at",
    )
    sweep_points = materialize_if_large(
        probes.unionByName(span_starts, allowMissingColumns=True)
    )
    overlap_counts = (
        Timeline.of(
            sweep_points, ["server_id", "other_type"], ["at", "asks", "first_event_id"]
        )
        .scan(reach=highest("ended_at"))
        .rows()
        .filter("reach >= started_at")
        .groupBy("incident_type", "other_type")
        .agg(
            *to_aliased_columns(
                overlapping_count="count(*)", server_count="count(DISTINCT server_id)"
            )
        )
    )
    with_totals = overlap_counts.join(
        spans.groupBy("incident_type").count(), "incident_type"
    )
    return with_totals.withColumns(
        columns(overlapping_share="overlapping_count / count")
    ).drop("count")


def find_incident_storms(events: DataFrame, min_servers: int = 3) -> DataFrame:
    """Find continuous periods of same-type incidents in a rack that affect at least `min_servers` servers."""
    keys = ["rack_id", "incident_type"]
    endpoints = explode_rows(
        [{"at": "started_at", "is_end": "false"}, {"at": "ended_at", "is_end": "true"}]
    )
    sweep_points = (
        get_incident_spans(events)
        .filter(_HAS_RACK)
        .select(*keys, "server_id", "first_event_id", endpoints)
    )
    return (
        Timeline.of(sweep_points, keys, ["at", "is_end", "first_event_id"])
        .scan(active=total("if(is_end, -1, 1)"))
        .scan(storm_start=forward_fill("if(active = 1 AND NOT is_end, at, NULL)"))
        .rows()
        .groupBy(*keys, "storm_start")
        .agg(
            *to_aliased_columns(
                storm_end="max(at)",
                incident_count="count_if(is_end)",
                server_count="count(DISTINCT server_id)",
                peak_concurrent="max(active)",
            )
        )
        .filter(f"server_count >= {min_servers}")
    )


def rank_servers_by_incident_time(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each rack's `top_n` servers by total incident time, counting overlapping time once."""
    keys = ["rack_id", "server_id"]
    spans = get_incident_spans(
        events, was_critical="max(severity = 'CRITICAL')"
    ).filter(_HAS_RACK)
    uncovered_micros = f"greatest({micros_between('greatest(started_at, covered_until)', 'ended_at')}, 0)"
    aggs = {
        "troubled_seconds": f"sum({uncovered_micros}) / 1e6",
        "incident_count": "count(*)",
        "critical_count": "count_if(was_critical)",
    }
    rank = "row_number() OVER (PARTITION BY rack_id ORDER BY troubled_seconds DESC, server_id) AS trouble_rank"
    server_stats = (
        group_overlapping_intervals(spans, keys, "first_event_id")
        .rows()
        .groupBy(*keys)
        .agg(*to_aliased_columns(**aggs))
    )
    return server_stats.selectExpr("rack_id", rank, "server_id", *aggs).filter(
        f"trouble_rank <= {top_n}"
    )


def find_cascades(events: DataFrame) -> DataFrame:
    """Return each incident with its cascade's earliest incident, size and server count.

    Overlapping incidents are linked if they share a server, or both a rack and a type. One sweep per
    link type first groups them into chains. The resulting graph has at most one edge per incident,
    from the first incident in its server chain to the first in its rack chain.
    """
    node_col = "first_event_id"
    server_chains = group_overlapping_intervals(
        get_incident_spans(events), ["server_id"], node_col
    ).rows()
    incidents = materialize(
        server_chains.withColumnRenamed("chain_id", "cascade").drop("covered_until")
    )
    with_known_rack = incidents.filter(_HAS_RACK).drop("incident_id", "server_id")
    rack_chains = group_overlapping_intervals(
        with_known_rack, ["rack_id", "incident_type"], node_col
    )
    components = connected_components(
        rack_chains.rows().selectExpr("cascade AS a", "chain_id AS b")
    )
    members = map_to_components(incidents, "cascade", components)
    aggs = {
        "root_incident_id": f"min_by(incident_id, struct(started_at, {node_col}))",
        "cascade_size": "count(*)",
        "cascade_servers": "count(DISTINCT server_id)",
    }
    cascade_stats = materialize(
        members.groupBy("cascade").agg(*to_aliased_columns(**aggs))
    )
    return join_lookup(members, cascade_stats, ["cascade"]).select("incident_id", *aggs)
