"""Spark settings the jobs are designed for.

The jobs never set session options themselves; a deployment applies these
when it builds its session (cluster settings given at submit time win):

* adaptive execution re-plans every shuffle at run time: it coalesces small
  partitions, splits skewed join partitions (a hot transponder address) and
  turns joins whose measured side is small into broadcasts;
* ``shuffle_partitions`` is an upper bound that adaptive execution coalesces
  down to ``advisory_partition_bytes`` per partition, so one value serves a
  day's load and a full-history rebuild;
* ``max_partition_bytes`` bounds the input split of a scan task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def recommended_conf(shuffle_partitions: int = 4000, advisory_partition_bytes: int = 128 * MiB,
                     max_partition_bytes: int = 256 * MiB, broadcast_bytes: int = 64 * MiB) -> dict[str, str]:
    """Session settings for large runs; pass ``shuffle_partitions`` of a few per core for small ones."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(app: str = "skymart", **conf_args) -> SparkSession:
    """A new session with :func:`recommended_conf` applied on top of whatever the launcher set.

    Settings given here also apply to an already running session, so call it
    before any other session is created.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in recommended_conf(**conf_args).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
