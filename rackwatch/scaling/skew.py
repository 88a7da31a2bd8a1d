"""Hot key detection and skew-aware joins.

These heuristics only choose between strategies that produce the same exact result. A bad estimate
affects performance, never correctness.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rackwatch.functions.sql import comma_join, literal
from rackwatch.storage import materialize

# Keys with fewer rows than this are never split, since a single task processes them quickly.
MIN_HOT_KEY_ROWS = "spark.rackwatch.minHeavyKeyRows"
# Lookup tables larger than this many bytes are never broadcast.
MAX_BROADCAST_BYTES = "spark.rackwatch.maxBroadcastBytes"
_DEFAULTS = {MIN_HOT_KEY_ROWS: 200_000, MAX_BROADCAST_BYTES: 32 << 20}

# Expected number of sampled rows for the smallest hot key.
_SAMPLE_ROWS = 200
# Approximate cap on sampled rows per shuffle task, for very large inputs.
_MAX_SAMPLES_PER_TASK = 50_000
# The size Spark reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1
# Longer strings are not inlined as literals in a query plan.
_MAX_KEY_LITERAL_LENGTH = 256
# Approximate size of one reading in a Parquet file.
_STORED_ROW_BYTES = 32
_SALT_COLUMN = "_piece_of_key"


@dataclass(frozen=True)
class HotKeys:
    """A SQL `condition` that matches the hot keys, and the estimated number of matching `rows`."""

    condition: str
    rows: float


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of `df`. Inputs of unknown size count as very large."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input row count of `df`, estimated from size, is below the hot key threshold."""
    return (
        estimate_input_bytes(df)
        < _get_setting(df.sparkSession, MIN_HOT_KEY_ROWS) * _STORED_ROW_BYTES
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are cheaper to recompute."""
    return df if is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work is not limited to one or two cores."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({comma_join(keys)})"


def compute_sample_rate(df: DataFrame) -> float:
    """Compute the sampling fraction needed to detect every hot key. The sample size is capped by cluster size."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    sample_rate = min(1.0, _SAMPLE_ROWS / _get_setting(spark, MIN_HOT_KEY_ROWS))
    max_sample_bytes = (
        _MAX_SAMPLES_PER_TASK * get_shuffle_partitions(spark) * _STORED_ROW_BYTES
    )
    return (
        sample_rate
        if input_bytes >= _UNKNOWN_BYTES
        else min(sample_rate, max_sample_bytes / max(input_bytes, 1))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a small sample of `df`. Return None if there are none."""
    if is_small(df):
        return None
    sample_rate = compute_sample_rate(df)
    return find_hot_keys_in_sample(
        df.select(*keys).sample(sample_rate, seed=0), keys, sample_rate
    )


def find_hot_keys_in_sample(
    sample_df: DataFrame, keys: Sequence[str], sample_rate: float
) -> HotKeys | None:
    """Detect hot keys in a sample. Each exceeds the average rows per shuffle task, so there are fewer than tasks.

    If the first key column is a string, the condition also lists its values to enable Parquet predicate pushdown.
    """
    spark, first_key = sample_df.sparkSession, keys[0]
    num_partitions = get_shuffle_partitions(spark)
    is_string = isinstance(sample_df.schema[first_key].dataType, StringType)
    can_inline_expr = (
        f"octet_length({first_key}) <= {_MAX_KEY_LITERAL_LENGTH} AND is_valid_utf8({first_key})"
        if is_string
        else "false"
    )
    keyed_df = sample_df.selectExpr(
        f"struct({key_hash_expr(keys)}, if({can_inline_expr}, {first_key}, NULL)) AS key"
    )
    counts_df = keyed_df.rollup("key").count()
    candidates_df = counts_df.filter(
        f"count >= {_get_setting(spark, MIN_HOT_KEY_ROWS) * sample_rate}"
    )
    key_counts = dict(candidates_df.orderBy(F.desc("count")).take(num_partitions + 1))
    sample_size = key_counts.pop(None, 0)
    hot_key_counts = {
        key: count
        for key, count in key_counts.items()
        if count * num_partitions > sample_size
    }
    if not hot_key_counts:
        return None
    hashes, key_values = zip(*hot_key_counts)
    condition = (
        f"{key_hash_expr(keys)} IN ({comma_join(f'{value}L' for value in hashes)})"
    )
    if None not in key_values:
        condition = f"{first_key} IS NOT NULL AND {first_key} IN ({comma_join(map(literal, sorted(set(key_values))))}) AND {condition}"
    return HotKeys(f"({condition})", sum(hot_key_counts.values()) / sample_rate)


def is_hot_key(spark: SparkSession, rows: int, total_rows: int) -> bool:
    """Return whether a key is hot, using exact row counts instead of a sample."""
    return (
        rows >= _get_setting(spark, MIN_HOT_KEY_ROWS)
        and rows * get_shuffle_partitions(spark) > total_rows
    )


def compute_salt_count(spark: SparkSession, rows: float) -> int:
    """Compute the number of salt buckets. Buckets are hash partitioned, so several per task balance the load."""
    target_buckets = math.ceil(16 * rows / _get_setting(spark, MIN_HOT_KEY_ROWS))
    return max(2, min(target_buckets, 4 * get_shuffle_partitions(spark)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure `df` and return whether it is small enough to broadcast."""
    row_bytes_expr = " + ".join(["16L", *map(_field_bytes_expr, df.schema)])
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]
    return total_bytes <= _get_setting(df.sparkSession, MAX_BROADCAST_BYTES)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with a lookup table that has at most one row per join key.

    When `rows` is large enough for skew to matter, the lookup table is broadcast if its measured size allows.
    Otherwise hot keys are joined separately, and the remaining keys use a shuffle join.
    """
    if is_small(rows):
        return rows.join(lookup_df, list(join_keys), how)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    hot_keys = find_hot_keys(rows, join_keys)
    if hot_keys is None:
        return rows.join(lookup_df, list(join_keys), how)
    non_hot_df = rows.filter(f"NOT {hot_keys.condition}")
    hot_df = rows.filter(hot_keys.condition)
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in join_keys}
    )
    hot_joined_df = _salted_join(
        hot_df, cast_lookup_df.filter(hot_keys.condition), join_keys, how
    )
    return non_hot_df.join(lookup_df, list(join_keys), how).unionByName(hot_joined_df)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast the lookup table, or salt the join if its few rows are too wide to broadcast."""
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    salt_count = get_shuffle_partitions(rows.sparkSession)
    # Derive the salt from the row's content so that task retries are deterministic.
    salted_df = rows.withColumn(
        _SALT_COLUMN, F.expr(f"pmod(xxhash64(string(struct(*))), {salt_count})")
    )
    replicated_lookup_df = lookup_df.withColumn(
        _SALT_COLUMN, F.expr(f"explode(sequence(0L, {salt_count - 1}))")
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _field_bytes_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(to_json(`{field.name}`)), 0)"
