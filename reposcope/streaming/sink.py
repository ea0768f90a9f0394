"""State store settings of the streaming aggregations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Streaming state lives in RocksDB on the executors' local disks and is
# checkpointed with the query, so state larger than memory survives restarts.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_state_store(spark: SparkSession) -> None:
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
