"""Structured Streaming plumbing: sources, exactly-once sinks, and runs.

* Sources read a stored table as a file stream with its declared schema;
  each new file is new input, and the checkpoint records which files were
  consumed, so a restart resumes without repeats or losses.
* Append sinks are Spark's file sink, whose commit log makes each
  micro-batch's output visible exactly once.
* Upsert sinks keep a keyed table current for aggregations in ``update``
  mode: every micro-batch writes a complete new version, named by its batch
  id, that replaces the batch's keys. A batch re-run after a failure writes
  a fresh attempt of the same version from the same base, so replays are
  idempotent and never remove earlier output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.catalog import attempted_versions, new_attempt, path_exists, version_path
from ledgerline.sources.tables import LANDING_SCHEMA, RAW_SCHEMAS

STREAM_SCHEMAS = {**RAW_SCHEMAS, "csv_landing": LANDING_SCHEMA}

_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks, so it may outgrow their memory.

    The session's own settings take precedence, and a stream that resumes keeps the kind of store it began with.
    """
    unset = {key: value for key, value in DISK_STATE.items() if spark.conf.get(key, None) is None}
    for key, value in unset.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A stored table read as a stream of its files.

    ``<data_dir>/<name>`` may be a folder of Parquet files (each file a new
    arrival) or the single file ``<data_dir>/<name>.parquet``.
    """
    folder = f"{data_dir.rstrip('/')}/{name}"
    path = folder if path_exists(spark, folder) else f"{folder}.parque[t]"
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_drained(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to process all input, re-raising its failure."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name} did not drain in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once commits."""
    writer = (df.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_appended(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """Committed rows of a file sink (an empty frame before the first commit)."""
    if not path_exists(spark, f"{sink_dir}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink_dir)


class UpsertTable:
    """A keyed table kept current by ``foreachBatch``: one full version per micro-batch.

    ``finish`` turns each batch of updated aggregate rows into output rows
    (for example exact means from sums and counts) before they replace the
    rows with the same keys.
    """

    def __init__(self, table_dir: str, keys: Sequence[str], finish=None):
        self.table_dir = table_dir
        self.keys = list(keys)
        self.finish = finish

    def _base(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        older = {v: p for v, p in attempted_versions(spark, self.table_dir).items() if v <= batch_id}
        return spark.read.parquet(older[max(older)]) if older else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.finish is not None:
            batch = self.finish(batch)
        base = self._base(spark, batch_id)
        if base is not None:
            cond = [base[k].eqNullSafe(batch[k]) for k in self.keys]
            merged = base.join(batch.select(*self.keys), cond, "left_anti").unionByName(batch)
        else:
            merged = batch
        merged.write.parquet(new_attempt(version_path(self.table_dir, batch_id + 1)))

    def result(self, spark: SparkSession, stream_schema) -> DataFrame:
        """The current table; before the first batch, an empty table of the output shape."""
        versions = attempted_versions(spark, self.table_dir)
        if versions:
            return spark.read.parquet(versions[max(versions)])
        empty = spark.createDataFrame([], stream_schema)
        return self.finish(empty) if self.finish is not None else empty


def upsert_stream(df: DataFrame, table: UpsertTable, checkpoint_dir: str, name: str | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Run an ``update``-mode aggregation into an :class:`UpsertTable`."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(table))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
