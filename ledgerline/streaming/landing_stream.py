"""Continuous ingestion of landed CSV lines into the raw tables.

Lines arrive as a stream. Each micro-batch appends its lines to a pending
store (one folder per batch id; a replayed batch writes a fresh attempt
with the same lines). A manifest announces each file's number of lines. When a run has drained all available
input, the files whose lines have all arrived and that have no recorded outcome yet are converted with
the batch loading rules and committed together: their typed rows per raw
table first, then their outcome rows, whose completed write is the commit
mark. A restart therefore never loads a file twice (committed outcomes are
excluded) and never loses one (uncommitted work is redone from the pending
lines). A failed file stays failed: its outcome is recorded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import unique_dir
from ledgerline.sources import landing
from ledgerline.sources.catalog import attempted_versions, new_attempt, path_exists, version_path
from ledgerline.sources.tables import LANDING_SCHEMA, RAW_SCHEMAS, read_table
from ledgerline.streaming.runner import run_until_drained, table_stream

OUTCOME_SCHEMA = "file_name string, target_table string, status string, rows_loaded bigint"


class LandingIngest:
    """Pending lines, committed outcomes and raw rows under one work folder."""

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.pending = f"{self.work_dir}/pending"
        self.commits = f"{self.work_dir}/commits"
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def stage(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(version_path(self.pending, batch_id)))

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        return attempted_versions(spark, self.commits, "outcomes/_SUCCESS")

    def outcomes(self, spark: SparkSession) -> DataFrame:
        paths = [f"{p}/outcomes" for _, p in sorted(self._committed(spark).items())]
        return spark.read.parquet(*paths) if paths else spark.createDataFrame([], OUTCOME_SCHEMA)

    def raw_table(self, spark: SparkSession, table: str) -> DataFrame:
        paths = [f"{p}/rows/{table}" for _, p in sorted(self._committed(spark).items())]
        paths = [p for p in paths if path_exists(spark, p)]
        return spark.read.parquet(*paths) if paths else spark.createDataFrame([], RAW_SCHEMAS[table])

    def finalize(self, spark: SparkSession, manifest: DataFrame) -> None:
        """Convert and commit every fully arrived file that has no outcome yet.

        A file of ``manifest`` (file_name, line_count) is complete once its lines 1 to line_count are there;
        other lines wait in the pending store.
        """
        staged = attempted_versions(spark, self.pending)
        if not staged:
            return
        lines = spark.read.schema(LANDING_SCHEMA).parquet(*[p for _, p in sorted(staged.items())])
        committed = self._committed(spark)
        done = self.outcomes(spark).select("file_name")
        waiting = (lines.join(done, "file_name", "left_anti").join(manifest, "file_name")
                   .where(F.col("line_no").between(1, F.col("line_count"))).dropDuplicates(["file_name", "line_no"]))
        complete = (waiting.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.max("line_count").alias("announced"))
                    .where("n = announced").select("file_name"))
        new_lines = waiting.join(complete, "file_name", "left_semi").drop("line_count").persist()
        try:
            if new_lines.limit(1).count() == 0:
                return
            target = new_attempt(version_path(self.commits, (max(committed) + 1) if committed else 1))
            records = landing.landed_records(new_lines).persist()
            checked = {t: landing.checked_records(new_lines, t, records).persist()
                       for t in landing.ENTITY_TABLES.values()}
            outcomes = landing.file_outcomes(new_lines, checked).persist()
            loaded = outcomes.where(F.col("status") == "loaded").select("file_name")
            for table, c in checked.items():
                cols = [f.name for f in RAW_SCHEMAS[table].fields]
                c.join(loaded, "file_name", "left_semi").select(*cols).write.parquet(f"{target}/rows/{table}")
            # The outcome rows are written last: their completed write commits the whole batch.
            outcomes.write.parquet(f"{target}/outcomes")
            for df in (outcomes, *checked.values(), records):
                df.unpersist()
        finally:
            new_lines.unpersist()


def stream_landing_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing stream until drained, commit arrived files, return all file outcomes."""
    ingest = LandingIngest(work_dir or unique_dir(spark, "streams", "landing_ingest"))
    lines = table_stream(spark, data_dir, "csv_landing", max_files_per_trigger)
    query = (lines.writeStream.option("checkpointLocation", ingest.checkpoint)
             .foreachBatch(ingest.stage).trigger(availableNow=True).start())
    run_until_drained(query)
    manifest = read_table(spark, data_dir, "landing_manifest").select("file_name", "line_count")
    ingest.finalize(spark, manifest)
    return ingest.outcomes(spark).select(
        "file_name", "target_table", "status", F.col("rows_loaded").cast("bigint").alias("rows_loaded"))
