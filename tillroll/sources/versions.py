"""Tables that change together, one version at a time.

A version is a small JSON file that names, for every table, the folders that hold
its parts. Folders are never changed once written: a new version names the new ones
and reuses all others, so a change costs what it touches, a job that stops halfway
leaves the last version as it was, and whoever reads an older version can go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import _fs_path, path_exists, read_json_lines, write_json_lines

# By table, then by part: the part's folder below the root and its number of rows. Of parts
# that share a folder also the column and value that tell them apart, and how many they are.
Tables = dict[str, dict[str, dict]]


class ChangedMeanwhile(RuntimeError):
    """Another job has published a version since this one began."""


class Versions:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def number(self) -> int:
        """The newest version; 0 when there is none."""
        fs, folder = _fs_path(self.spark, f"{self.root}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def tables(self, number: int | None = None) -> Tables:
        """The parts of all tables in a version, by default the newest one."""
        number = self.number() if number is None else number
        return read_json_lines(self.spark, f"{self.root}/versions/{number:012d}.json")[0] if number else {}

    def publish(self, after: int, tables: Tables) -> int:
        """Make ``tables`` the version that follows ``after``."""
        path = f"{self.root}/versions/{after + 1:012d}.json"
        if self.number() != after or path_exists(self.spark, path):
            raise ChangedMeanwhile(f"{self.root} has a newer version than {after}")
        write_json_lines(self.spark, [tables], path)
        return after + 1

    def write(self, rows: DataFrame, table: str, part: str) -> dict[str, dict]:
        """Write ``rows`` as one part of ``table``, not yet published."""
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return {part: {"folder": folder, "rows": self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}").count()}}

    def write_parts(self, rows: DataFrame, table: str, by: str) -> dict[str, dict]:
        """Write a part for each value of the column ``by``. These parts share a folder, so
        that files, and the time to list them, grow with the rows and not with the parts.
        One small record per part reaches the driver."""
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        counts = self.spark.read.schema(f"{by} string").parquet(f"{self.root}/{folder}").groupBy(by).count().collect()
        return {r[by]: {"folder": folder, "by": by, "value": r[by], "of": len(counts), "rows": r["count"]} for r in counts}

    def read(self, parts: dict[str, dict], schema, files: list[str] | None = None) -> DataFrame:
        """The rows of some parts of a table together, or those in some of their ``files``,
        each named by folder and file."""
        folders: dict[str, list[dict]] = {}
        for part in parts.values():
            folders.setdefault(part["folder"], []).append(part)
        paths = [f"{self.root}/{p}" for p in (folders if files is None else files)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        for folder, own in folders.items():
            if len(own) < own[0].get("of", 1):
                asked = F.col(own[0]["by"]).isin([p["value"] for p in own])
                rows = rows.where(asked if len(folders) == 1 else asked | ~F.col("_metadata.file_path").contains(folder))
        return rows


def rows_of(parts: dict[str, dict]) -> int:
    return sum(p["rows"] for p in parts.values())
