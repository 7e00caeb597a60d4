"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fornada.operators.frames import union_all
from fornada.session import shuffle_partitions, get_size_setting_bytes
from fornada.storage.scratch import stage

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# A key is hot once it fills this fraction of an average partition. Small salt buckets (slices)
# even out hash collisions.
_HOT_KEY_SHARE = 0.25
_SLICES_PER_PARTITION = 64
_PIECE_BITS = 12
_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


class HotKeySample:
    """Detect the hot values of one or more join keys from a single, lazily collected sample."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = [list(key) for key in keys]

    def slices(self, key: Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot value of `key` to its number of salt buckets."""
        key_index = self._keys.index(list(key))
        return {
            key_hash: num_salts
            for index, key_hash, num_salts in self._hot
            if index == key_index
        }

    @cached_property
    def _hot(self) -> list[Row]:
        """Collect the hot values. The threshold limits the result to a few per partition."""
        columns = dict.fromkeys(column for key in self._keys for column in key)
        sample = self._rows.select(*columns).sample(_SAMPLE_FRACTION, seed=0)
        hashes = posexplode(array(*(xxhash64(*key) for key in self._keys)))
        counts = sample.select(hashes).groupBy("pos", "col").count()
        count = col("count")
        total_partitions = shuffle_partitions(self._rows.sparkSession) * len(self._keys)
        share = count * total_partitions / counts.agg(F.sum(count)).scalar()
        hot_keys = counts.filter(
            (count >= _MIN_SAMPLED_ROWS) & (share >= _HOT_KEY_SHARE)
        )
        return hot_keys.select(
            "pos", "col", ceil(share * _SLICES_PER_PARTITION)
        ).collect()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | HotKeySample | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join a large `df` to a `lookup_df` that has one or a few rows per join key.

    The lookup table is broadcast only if its total input size fits the session's broadcast
    threshold. Otherwise hot keys are detected by sampling and salted in proportion to their
    frequency, and only their lookup rows are replicated. Sampling affects partitioning, never the
    join result. Milder skew is left to adaptive query execution.

    `spread_by` names columns that vary within a key. The salt is their hash, so partitioning is
    deterministic across task retries. `how` is inner, left, left_semi or left_anti.

    Sampling evaluates `df` a second time. To avoid that, pass a cheaper table with the same keys
    as `sample_from`, or set `costly` to stage `df` first. Several lookups from the same DataFrame
    can share a `HotKeySample`.
    """
    keys = list(on)
    if _input_bytes(lookup_df) <= get_size_setting_bytes(
        lookup_df.sparkSession, _BROADCAST_THRESHOLD
    ):
        return df.join(broadcast(lookup_df), keys, how)
    if costly:
        df = stage(df)
    sample = df if sample_from is None else sample_from
    hot_keys = (
        sample if isinstance(sample, HotKeySample) else HotKeySample(sample, keys)
    ).slices(keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)

    salt_counts = expr(
        f"map({', '.join(f'{value}L, {count}L' for value, count in hot_keys.items())})"
    )
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    # A map lookup is a linear scan, so only do it for hot keys.
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    # A non-nullable salt avoids an inferred null filter that would compute it a second time.
    salted = df.withColumn("_salt", zeroifnull(pmod(xxhash64(*spread_by), num_salts)))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def range_partitioned_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    order_col: str,
    *,
    ranges: int,
    sample_from: DataFrame,
    sample: HotKeySample | None = None,
) -> DataFrame:
    """Left join like `lookup_join`, range partitioning the result by `on` and `order_col`.

    A single shuffle serves both the join and a sort. `lookup_df` must have one row per key, which
    is sorted ahead of that key's rows and forward-filled into them. Hot keys are split into
    buckets by the integer column `order_col`, with the lookup row replicated to each bucket.
    `sample_from` is a cheaper table that must contain all the values of `on` and `order_col` in
    `df`. Pass a `sample` of it to share hot key detection with other lookups.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (sample or HotKeySample(sample_from, keys)).slices(keys)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    bucket = (
        when(is_hot, shiftright(order_col, _PIECE_BITS)).otherwise(0).alias("_piece")
    )
    lookup_rows = lookup_df.select(
        *keys, struct(*lookup_df.drop(*keys).columns).alias("_found")
    )
    dfs = [
        df.select("*", bucket),
        lookup_rows.filter(~is_hot).withColumn("_piece", lit(0)),
    ]
    if hot_keys:
        hot_buckets = sample_from.filter(is_hot).select(*keys, bucket).distinct()
        dfs.append(hot_buckets.join(broadcast(lookup_rows.filter(is_hot)), keys))

    combined = union_all(dfs).repartitionByRange(ranges, *keys, "_piece")
    combined = combined.withColumn("_is_row", col("_found").isNull())
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy("_is_row", order_col)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = combined.withColumn("_found", first("_found").over(running_window))
    return joined.filter("_is_row").select(*df.columns, "_found.*")


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in the single-column `keys_df`. Small key sets are broadcast."""
    distinct_keys = stage(keys_df.toDF(key).distinct(), "keys")
    matched = lookup_join(
        df, distinct_keys, [key], spread_by=df.columns, how="left_semi"
    )
    return matched.select(*df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose join key is not in `keys_df`, using null-safe equality.

    `df` should have few rows per key. `keys_df` may contain any number of duplicate keys, as they
    are deduplicated before the shuffle.
    """
    keys_df = keys_df.select(
        *(col(key).alias(f"_known_{key}") for key in on)
    ).distinct()
    join_condition = [col(key).eqNullSafe(col(f"_known_{key}")) for key in on]
    return df.join(keys_df, join_condition, "left_anti")


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf relations; very large if any size is unknown.

    Spark's estimate for `df` itself is unusable, as it multiplies the sizes of both join sides.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
