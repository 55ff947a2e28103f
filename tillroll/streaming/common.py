"""Stream sources, draining, and summaries merged after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery



def file_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``; the
    schema is taken from the files present now."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def epoch_run_id(epoch: int) -> str:
    return f"{epoch:012d}"


class BucketedSummary:
    """A keyed summary stored partitioned by a hash bucket of its key and
    merged in place after each micro-batch: only buckets holding updated keys
    are rewritten (dynamic partition overwrite), so the cost of a micro-batch
    follows its updates, not the size of the summary.

    Update-mode rows carry absolute aggregate values, so merging the same
    epoch twice leaves the same rows: a replayed micro-batch is harmless."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _bucket(self):
        from pyspark.sql import functions as F
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def merge(self, epoch: int, updates: DataFrame) -> None:
        from pyspark.sql import functions as F
        from tillroll.sources.tables import path_exists, remove_own_folder
        tagged = updates.withColumn("key_bucket", self._bucket())
        # At most ``buckets`` small integers reach the driver.
        touched = [r[0] for r in tagged.select("key_bucket").distinct().collect()]
        if not touched:
            return
        merged = tagged
        if path_exists(self.spark, f"{self.root}/data"):
            current = self.spark.read.parquet(f"{self.root}/data").filter(F.col("key_bucket").isin(touched))
            merged = current.join(updates.select(self.key), self.key, "left_anti").unionByName(tagged)
        # Materialize first: the buckets being replaced are also being read.
        side = f"{self.root}/_merge/epoch={epoch}"
        merged.write.mode("overwrite").parquet(side)
        (self.spark.read.parquet(side).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("key_bucket").parquet(f"{self.root}/data"))
        remove_own_folder(self.spark, side)

    def read(self) -> DataFrame | None:
        from tillroll.sources.tables import path_exists
        if not path_exists(self.spark, f"{self.root}/data"):
            return None
        return self.spark.read.parquet(f"{self.root}/data").drop("key_bucket")
