"""A session configured for the analyses."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "tallyspark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the settings the plans assume.

    UTC session time keeps period labels of zone-free timestamps stable;
    adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (one product holds a tenth of all lines) and turns joins into
    broadcasts when a side proves small at run time. Streaming state (the
    order ids a deduplicating stream remembers for the watermark delay, the
    open windows) lives in RocksDB, off the executor heap and spilled to local
    disk, so it can outgrow executor memory. Checkpointed intermediates are deleted
    once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
