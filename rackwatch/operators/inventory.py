"""Fleet inventory and reconciliation: topology, shards, ownership and reporting completeness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns, to_aliased_columns
from rackwatch.functions.times import (
    at_least_apart,
    timestamp_literal,
    to_micros,
    micros_between,
)
from rackwatch.operators.arrivals import get_max_time
from rackwatch.operators.ordering import Readings, to_server_timeline
from rackwatch.rules import INACTIVITY_TIMEOUT
from rackwatch.scaling.intervals import join_ranges, min_over_ranges
from rackwatch.scaling.skew import join_lookup
from rackwatch.scaling.timeline import Timeline, lag_scan, total
from rackwatch.storage import materialize


def summarize_topology(readings: DataFrame) -> DataFrame:
    """Compute exact counts of reporting servers and racks, per rack and for the whole fleet."""
    server_counts = readings.groupBy("rack_id", "server_id").agg(
        *to_aliased_columns(readings="count(*)")
    )
    rack_totals = server_counts.groupBy(
        *to_aliased_columns(scope="'rack'"), "rack_id"
    ).agg(
        *to_aliased_columns(
            server_count="count(*)", rack_count="1L", reading_count="sum(readings)"
        )
    )
    fleet_totals = server_counts.agg(
        *to_aliased_columns(
            server_count="count(DISTINCT server_id)",
            rack_count="count(DISTINCT rack_id)",
            reading_count="coalesce(sum(readings), 0)",
        )
    )
    return rack_totals.unionByName(
        fleet_totals.withColumns(columns(scope="'fleet'", rack_id="''"))
    )


def assign_shards(
    servers: DataFrame, total_shards: int, shard_index: int | None = None
) -> DataFrame:
    """Split servers into contiguous shards by server number, spreading the remainder over the first shards.

    If `shard_index` is given, return only the servers in that shard.
    """
    if total_shards <= 0:
        raise ValueError("total_shards must be positive")
    if shard_index is not None and shard_index not in range(total_shards):
        raise ValueError(f"there is no shard {shard_index} among {total_shards}")
    base_size, remainder = divmod(servers.count(), total_shards)

    def shard_offset_expr(shard: str) -> str:
        return f"({shard}) * {base_size}L + least({shard}, {remainder})"

    shard_expr = f"""int(if(
        server_index <= {remainder * (base_size + 1)},
        (server_index - 1) div {base_size + 1},
        (server_index - 1 - {remainder}) div {max(base_size, 1)}
    ))"""
    assigned = (
        Timeline.of(
            servers.select("server_id", "server_no"), [], ["server_no", "server_id"]
        )
        .scan(server_index=total("1"))
        .with_columns(shard_index=shard_expr)
        .with_columns(
            shard_start=f"{shard_offset_expr('shard_index')} + 1",
            shard_end=shard_offset_expr("shard_index + 1"),
        )
        .rows()
    )
    return (
        assigned
        if shard_index is None
        else assigned.filter(f"shard_index = {shard_index}")
    )


def join_shard_owners(servers: DataFrame, producers: DataFrame) -> DataFrame:
    """Join each server to every producer whose range contains its server number."""
    inventory = servers.select("server_id", "server_no")
    return join_ranges(
        inventory, "server_no", producers, "server_start_index", "server_end_index"
    )


def check_shard_coverage(servers: DataFrame, producers: DataFrame) -> DataFrame:
    """List the producers that own each server, and flag servers that don't have exactly one."""
    owners = join_shard_owners(servers, producers).groupBy("server_id")
    return servers.join(
        owners.agg(*to_aliased_columns(names="collect_list(producer_name)")),
        "server_id",
        "left",
    ).selectExpr(
        "server_id",
        "server_no",
        "bigint(coalesce(array_size(names), 0)) AS owner_count",
        "concat_ws(',', sort_array(names)) AS owners",
        "CASE WHEN names IS NULL THEN 'unowned' WHEN array_size(names) = 1 THEN 'ok' ELSE 'duplicated' END AS verdict",
    )


def reconcile_inventory(
    readings: DataFrame, servers: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Compare the inventory with each server's latest reading and classify any discrepancies."""
    latest_expr = (
        "max(struct(event_time AS last_seen, reading_id, rack_id AS reported_rack_id))"
    )
    latest_readings = materialize(
        readings.groupBy("server_id")
        .agg(*to_aliased_columns(newest=latest_expr))
        .select("server_id", "newest.*")
    )
    clock = timestamp_literal(get_max_time(latest_readings, "last_seen"))
    finding = f"""CASE
        WHEN rack_id IS NULL THEN 'unlisted'
        WHEN last_seen IS NULL THEN 'never_reported'
        WHEN {at_least_apart("last_seen", clock, timeout)} THEN 'silent'
        WHEN rack_id != reported_rack_id THEN 'wrong_rack'
        ELSE 'ok'
    END"""
    return servers.join(latest_readings, "server_id", "full").selectExpr(
        "server_id",
        "rack_id AS listed_rack_id",
        "reported_rack_id",
        "last_seen",
        f"{finding} AS finding",
    )


def compute_completeness(
    readings: Readings,
    servers: DataFrame,
    producers: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute the fraction of reporting slots with a reading, and the longest gap, for each owned server.

    The period is [`start`, `end`). Slot length is the shortest interval among the server's producers.
    """
    if end <= start:
        raise ValueError("the period must end after it starts")
    period_micros = to_micros(end - start)
    inventory = servers.select("server_id", "server_no")
    active_producers = producers.filter("nanvl(interval_seconds, 0) > 0")
    owned_servers = min_over_ranges(
        inventory,
        "server_no",
        active_producers,
        "server_start_index",
        "server_end_index",
        "interval_seconds",
    )
    intervals = materialize(owned_servers.drop("server_no"))
    time_offsets = (
        to_server_timeline(readings)
        .apply(
            lambda df: df.filter(
                f"event_time >= {timestamp_literal(start)} AND event_time < {timestamp_literal(end)}"
            )
        )
        .scan(time_before=lag_scan("event_time"))
        .select(
            at=micros_between(timestamp_literal(start), "event_time"),
            before=micros_between(timestamp_literal(start), "time_before"),
        )
        .rows()
    )
    slot_micros = "(interval_seconds * 1e6)"
    coverage = (
        join_lookup(time_offsets, intervals, ["server_id"])
        .groupBy("server_id")
        .agg(
            *to_aliased_columns(
                covered_slots=f"count_if(NOT floor(at / {slot_micros}) <=> floor(before / {slot_micros}))",
                longest_gap=f"greatest(max(at - coalesce(before, 0)), {period_micros} - max(at))",
            )
        )
    )
    expected_slots = f"greatest(ceil({period_micros} / {slot_micros}), 1)"
    return intervals.join(coverage, "server_id", "left").selectExpr(
        "server_id",
        "interval_seconds",
        f"{expected_slots} AS expected_slots",
        "coalesce(covered_slots, 0) AS covered_slots",
        f"coalesce(covered_slots, 0) / {expected_slots} AS completeness",
        f"coalesce(longest_gap, {period_micros}) / 1e6 AS longest_gap_seconds",
    )
