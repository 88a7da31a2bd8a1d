"""Health checks for the raw topic: schema violations, offset gaps, partition skew and hot keys."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame

from rackwatch.functions import payloads
from rackwatch.functions.sql import (
    columns,
    comma_join,
    literal,
    to_aliased_columns,
    struct_of,
)
from rackwatch.functions.times import TEN_MINUTES, slot_start
from rackwatch.operators.decoding import decode_readings
from rackwatch.scaling.skew import join_lookup
from rackwatch.scaling.timeline import Timeline, lag_scan
from rackwatch.schema import DECISION_FIELDS, METRICS, PAYLOAD_SCHEMA, RECORD_KEY


def count_schema_violations(records: DataFrame) -> DataFrame:
    """Count payloads that violate the schema, per violation type and key. Duplicate keys use their last value."""

    def known_key_violation_expr(key: str) -> str:
        problem_expr = f"""CASE coalesce(try_element_at(filter(members, member -> member.key = '{key}'), -1).kind, 'absent')
            WHEN '{"number" if key in METRICS else "string"}' THEN NULL
            WHEN 'absent' THEN 'missing_key'
            WHEN 'null' THEN 'null_value'
            ELSE 'wrong_type'
        END"""
        return struct_of({"problem": problem_expr, "key_name": literal(key)})

    known_keys, forbidden_keys = (
        comma_join(map(literal, keys))
        for keys in (PAYLOAD_SCHEMA.names, DECISION_FIELDS)
    )
    extra_key_problem = f"if(key IN ({forbidden_keys}), 'forbidden_key', 'unknown_key')"
    extra_key_violation = struct_of({"problem": extra_key_problem, "key_name": "key"})
    object_violations = f"""concat(
        array({comma_join(map(known_key_violation_expr, PAYLOAD_SCHEMA.names))}),
        transform(array_except(members.key, array({known_keys})), key -> {extra_key_violation})
    )"""
    non_object_violation = struct_of({"problem": "'not_object'", "key_name": "''"})
    return (
        records.filter(f"NOT {payloads.has_standard_layout('string(msg_value)')}")
        .selectExpr(f"{payloads.extract_field_types('string(msg_value)')} AS members")
        .selectExpr(
            f"inline(if(members IS NULL, array({non_object_violation}), {object_violations}))"
        )
        .filter("problem IS NOT NULL")
        .groupBy("problem", "key_name")
        .agg(*to_aliased_columns(record_count="count(*)"))
    )


def find_offset_gaps(records: DataFrame, consumer_offsets: DataFrame) -> DataFrame:
    """Find missing offset ranges: gaps between records, and records that expired before being consumed."""
    range_starts = (
        Timeline.of(
            records.select(*RECORD_KEY, "broker_time"), ["partition_id"], ["msg_offset"]
        )
        .scan(offset_before=lag_scan("msg_offset"))
        .rows()
        .filter("offset_before IS NULL OR offset_before < msg_offset - 1")
    )

    def select_gaps(df: DataFrame, first_missing_expr: str, kind: str) -> DataFrame:
        return df.filter(f"{first_missing_expr} < msg_offset").selectExpr(
            "partition_id",
            f"{first_missing_expr} AS first_missing",
            "msg_offset - 1 AS last_missing",
            f"msg_offset - ({first_missing_expr}) AS missing_count",
            f"'{kind}' AS kind",
            "broker_time AS resumed_at",
        )

    earliest_offsets = records.groupBy("partition_id").agg(
        *to_aliased_columns(
            broker_time="min_by(broker_time, msg_offset)", msg_offset="min(msg_offset)"
        )
    )
    expired_gaps = select_gaps(
        earliest_offsets.join(consumer_offsets, "partition_id"),
        "next_offset",
        "expired",
    )
    return select_gaps(range_starts, "offset_before + 1", "hole").unionByName(
        expired_gaps
    )


def summarize_partition_health(
    records: DataFrame, consumer_offsets: DataFrame
) -> DataFrame:
    """Summarize each partition's volume, consumer lag and records whose key does not match their server ID."""
    with_read_status = join_lookup(
        records, consumer_offsets, ["partition_id"], "left"
    ).selectExpr(
        "*",
        "octet_length(msg_value) AS bytes",
        "coalesce(msg_offset >= next_offset, true) AS is_unread",
    )
    # Fast path: in the standard layout, the server ID is the fourth quoted string. Only other payloads are parsed.
    payload_expr = "string(msg_value)"
    fourth_string_expr = (
        f"""substring_index(substring_index({payload_expr}, '"', 8), '"', -1)"""
    )
    fast_path_id_expr = (
        f"if({payloads.has_standard_layout(payload_expr)}, {fourth_string_expr}, NULL)"
    )
    classified = with_read_status.selectExpr(
        "*", f"{fast_path_id_expr} AS usual_id"
    ).selectExpr("*", "if(usual_id IS NULL, msg_value, NULL) AS unusual")
    decoded = decode_readings(
        classified,
        ["partition_id", "msg_key", "bytes", "is_unread", "usual_id"],
        "unusual",
    )
    decoded = decoded.withColumns(columns(server_id="coalesce(usual_id, server_id)"))
    key_stats = decoded.groupBy("partition_id", "msg_key").agg(
        *to_aliased_columns(
            records="count(*)",
            bytes="sum(bytes)",
            unread="count_if(is_unread)",
            wrongly_keyed="count_if(server_id != '' AND NOT msg_key <=> binary(server_id))",
        )
    )
    return key_stats.groupBy("partition_id").agg(
        *to_aliased_columns(
            record_count="sum(records)",
            record_share=f"try_divide(sum(records), {records.count()})",
            value_bytes="coalesce(sum(bytes), 0)",
            key_count="count(msg_key)",
            unread_count="sum(unread)",
            wrong_key_count="sum(wrongly_keyed)",
        )
    )


def find_frequent_keys(
    records: DataFrame,
    min_share: float = 0.05,
    max_error: float = 0.005,
    slot_duration: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Find keys with more than `min_share` of a time slot's keyed records, using a frequent-items sketch.

    The sketch keeps a fixed number of counters per slot. Its counts are accurate to within
    `max_error` times the slot's record count, so there are no false negatives, and no key with a
    share below `min_share - 2 * max_error` is reported.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("the error must be positive and less than half of the share")
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    max_items_tracked = math.ceil(4 / max_error)
    return (
        records.filter("msg_key IS NOT NULL")
        .groupBy(
            *to_aliased_columns(slot_start=slot_start("broker_time", slot_duration))
        )
        .agg(
            *to_aliased_columns(
                slot_records="count(*)",
                top=f"approx_top_k(hex(msg_key), {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr("slot_start", "slot_records", "inline(top)")
        .filter(f"count >= {min_share - max_error} * slot_records")
        .selectExpr(
            "slot_start",
            "unhex(item) AS msg_key",
            "slot_records",
            "count AS estimated_records",
        )
    )
