"""Publishing: versioned tables with atomic replacement.

A mart is never overwritten in place, because a failed ``mode('overwrite')``
leaves no readable table. Instead each build writes a new immutable version
folder and only then repoints the catalog table ``<namespace>.<name>`` at it, so
readers see either the old complete table or the new complete one.

Staging and intermediate models are catalog views (``sources.views``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_versions(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if not m:
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:010d}"


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = list_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table_dir, version))


def write_next_version(spark: SparkSession, table_dir: str, df: DataFrame, attempts: int = 5) -> int:
    """Write ``df`` as a new version folder; returns its number once complete.

    A concurrent writer that took the same number first makes this write
    fail before any data moves; the next free number is then tried.
    """
    for _ in range(attempts):
        existing = list_versions(spark, table_dir, complete_only=False)
        version = (existing[-1] + 1) if existing else 1
        try:
            df.write.mode("errorifexists").parquet(version_path(table_dir, version))
            return version
        except AnalysisException as err:
            if "PATH_ALREADY_EXISTS" not in str(err):
                raise
    raise RuntimeError(f"no free version under {table_dir} after {attempts} attempts")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def publish_table(spark: SparkSession, df: DataFrame, root: str, namespace: str, name: str) -> DataFrame:
    """Materialise ``df`` as ``<namespace>.<name>``, replacing the previous build atomically.

    The data goes to ``<root>/<namespace>/<name>/v=<n>``; the catalog table is
    repointed only after the write has fully succeeded, so a failed build
    leaves the previous version readable.
    """
    ensure_namespace(spark, namespace, f"{root.rstrip('/')}/{namespace}")
    table_dir = f"{root.rstrip('/')}/{namespace}/{name}"
    version = write_next_version(spark, table_dir, df)
    return point_table(spark, namespace, name, version_path(table_dir, version), df.schema)


def drop_relation(spark: SparkSession, full_name: str, unless: str) -> None:
    """Remove a catalog entry of another kind than ``unless`` (VIEW or TABLE); stored files stay."""
    if spark.catalog.tableExists(full_name):
        kind = "VIEW" if spark.catalog.getTable(full_name).tableType == "VIEW" else "TABLE"
        if kind != unless:
            spark.sql(f"DROP {kind} {full_name}")


def point_table(spark: SparkSession, namespace: str, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Let the catalog table ``<namespace>.<name>`` show the Parquet files of ``path``, and read it.

    A table with the same columns only changes its location. A session that has read the table before keeps to the
    version it knows, which stays complete, until ``REFRESH TABLE``.
    """
    full_name = f"`{namespace}`.`{name}`"
    drop_relation(spark, full_name, unless="TABLE")
    exists = spark.catalog.tableExists(full_name)
    columns = [(field.name, field.dataType) for field in schema]
    if exists and [(field.name, field.dataType) for field in spark.table(full_name).schema] == columns:
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full_name)
    else:
        if exists:
            spark.sql(f"DROP TABLE {full_name}")
        spark.catalog.createTable(full_name, path=path, source="parquet", schema=schema)
    return spark.table(full_name)


def table_or_none(spark: SparkSession, qualified: str) -> DataFrame | None:
    """The named table or view, or None when it does not exist."""
    return spark.table(qualified) if spark.catalog.tableExists(qualified) else None


def new_attempt(version_dir: str) -> str:
    """A fresh folder for one attempt at writing a version; a retry never touches earlier attempts."""
    return f"{version_dir.rstrip('/')}/attempt={uuid.uuid4().hex}"


def complete_attempt(spark: SparkSession, version_dir: str, marker: str = "_SUCCESS") -> str | None:
    """Some attempt folder of ``version_dir`` whose ``marker`` exists (attempts of one version are equal)."""
    fs, root = _fs(spark, version_dir)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        name = status.getPath().getName()
        if name.startswith("attempt=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            return f"{version_dir.rstrip('/')}/{name}"
    return None


def attempted_versions(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> dict[int, str]:
    """Version number -> a complete attempt folder, for every version that has one."""
    out = {}
    for v in list_versions(spark, table_dir, complete_only=False):
        path = complete_attempt(spark, version_path(table_dir, v), marker)
        if path is not None:
            out[v] = path
    return out
