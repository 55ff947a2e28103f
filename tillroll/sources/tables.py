"""Published tables on any Hadoop-compatible file system.

Small JSON records (manifests, reports, publication markers) are written
through Spark so they land on the same shared storage as the data. Existence
checks and listings use the Hadoop FileSystem API of the session, so paths
may be local, HDFS or object stores alike.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder the caller created earlier in the same run
    (never a path that came from an argument or the data)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_json_lines(spark: SparkSession, records: list[dict], path: str) -> None:
    """Write small records as one JSON-lines file at ``path`` (overwrite),
    through the session's Hadoop FileSystem: no Spark job for a few bytes.
    The file is written beside its final name and renamed into place, so a
    reader never sees half a file."""
    text = "".join(json.dumps(r, sort_keys=True, default=str) + "\n" for r in records)
    fs, target = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.__writing")
    out = fs.create(staging, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(target, True)
    fs.rename(staging, target)


def read_json_lines(spark: SparkSession, path: str) -> list[dict]:
    """Read records written by ``write_json_lines``; corrupt lines are skipped."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        data = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    out = []
    for line in data.decode("utf-8").splitlines():
        try:
            out.append(json.loads(line))
        except ValueError:
            continue
    return out


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = (),
                cluster: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Snappy Parquet, optionally partitioned
    and sorted inside each file (so min/max statistics prune lookups).

    With ``cluster`` the rows are first range-partitioned on the partition and
    sort keys: each task then holds a contiguous key range and writes few,
    large files, and a hot partition value is split across several tasks
    instead of landing in one."""
    out = df
    if cluster and (partition_by or sort_by):
        from tillroll.operators.ids import range_partition
        out = range_partition(out, [*partition_by, *sort_by[:1]])
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class TableSet:
    """Tables published together: each run writes all its tables under
    ``root/run=<id>/`` and then a ``_published`` marker. Readers take the
    run published last, whatever its id, so a run that fails half way is never
    seen and the previous complete set stays readable."""

    MARKER = "_published"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/run={run_id}"

    def publish(self, run_id: str, info: dict) -> None:
        write_json_lines(self.spark, [info], f"{self.run_path(run_id)}/{self.MARKER}")

    def new_run(self, run_id: str) -> str:
        """``run_id``, with a number behind it when an earlier attempt has its folder."""
        taken, attempt, name = set(list_dirs(self.spark, self.root)), 1, run_id
        while f"run={name}" in taken:
            attempt += 1
            name = f"{run_id}-{attempt}"
        return name

    def current_run(self) -> str | None:
        published = []
        for folder in list_dirs(self.spark, self.root):
            fs, marker = _fs_path(self.spark, f"{self.root}/{folder}/{self.MARKER}")
            if folder.startswith("run=") and fs.exists(marker):
                published.append((fs.getFileStatus(marker).getModificationTime(), folder.removeprefix("run=")))
        return max(published)[1] if published else None

    def read(self, table: str) -> DataFrame:
        run_id = self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no published run under {self.root}")
        return self.spark.read.parquet(f"{self.run_path(run_id)}/{table}")
