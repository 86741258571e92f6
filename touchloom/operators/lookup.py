"""A many-to-one lookup join that handles skewed join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from touchloom.session import checkpoint_with_metrics, shuffle_partitions

BROADCAST_BYTES_CONF = "spark.touchloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 16

# Hot keys are salted so that each bucket holds at most 1/N of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4


class LookupTable:
    """A lookup table with one or very few rows per key, for joining to potentially skewed data.

    The table is checkpointed once and its size estimated. It is broadcast if it fits within
    ``spark.touchloom.broadcastBytes``. Otherwise both sides are shuffled and hot keys are salted.
    Spark's skew join optimization does not apply here, as it skips joins on aggregated input.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_bytes = reduce(operator.add, map(_field_bytes, table.schema.fields))
        self.table, metrics = checkpoint_with_metrics(
            table, rows=F.count("*"), bytes=F.sum(row_bytes)
        )
        self.row_count = metrics["rows"]
        threshold = table.sparkSession.conf.get(
            BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)
        )
        self.is_broadcast = (metrics["bytes"] or 0) <= int(threshold)

    def join(
        self, df: DataFrame, how: str = "left", on: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df`` to the lookup table with null-safe equality, adding its non-key columns.

        ``how`` is 'left', 'inner', 'semi' or 'anti'. ``on`` names the join keys in ``df`` if they
        differ from the table's. The salted join scans ``df`` twice, once for its keys only.
        """
        right_keys = [f"_key{i}" for i in range(len(self.keys))]
        left_keys = list(on or self.keys)
        lookup_df = self.table.withColumnsRenamed(dict(zip(self.keys, right_keys)))
        conditions = [
            F.col(a).eqNullSafe(F.col(b))
            for a, b in zip(left_keys, right_keys, strict=True)
        ]
        if self.is_broadcast:
            return df.join(F.broadcast(lookup_df), conditions, how).drop(*right_keys)

        hot_keys_df = _find_hot_keys(df, left_keys)
        # Salt by input partition rather than row order, so task retries are deterministic.
        df = _with_salt_bucket_counts(df, left_keys, hot_keys_df).select(
            *df.columns, F.pmod(F.spark_partition_id(), "_shares").alias("_salt")
        )
        lookup_df = _with_salt_bucket_counts(lookup_df, right_keys, hot_keys_df).select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_copy"),
        )
        conditions.append(F.col("_salt") == F.col("_copy"))
        return df.join(lookup_df.hint("merge"), conditions, how).drop(
            *right_keys, "_salt", "_copy"
        )


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        content_bytes = F.lit(0)
    else:
        content_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(content_bytes, F.lit(0)).cast("bigint") + _FIELD_OVERHEAD_BYTES


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and bucket count of each key that needs multiple salt buckets.

    The result has fewer rows than the total number of buckets.
    """
    total_buckets = shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_TASK
    key_counts_df = df.groupBy(F.xxhash64(*keys).alias("_hash")).count()
    total_rows = key_counts_df.agg(F.sum("count")).scalar()
    bucket_count = F.ceil(F.col("count") / total_rows * total_buckets).cast("int")
    return key_counts_df.select("_hash", bucket_count.alias("_shares")).filter(
        "_shares > 1"
    )


def _with_salt_bucket_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    return hashed_df.join(F.broadcast(hot_keys_df), "_hash", "left").fillna(
        {"_shares": 1}
    )
