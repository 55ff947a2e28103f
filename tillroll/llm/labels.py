"""Joining labels to documents, and which documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``. A missing
    id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def one_label(labels: DataFrame, column: str) -> DataFrame:
    """doc_id and ``label`` (0 or 1) of every labelled document. Missing labels
    don't count; of contradicting rows the larger label holds."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1)).groupBy("doc_id").agg(
        F.max(F.col(column).cast("double")).alias("label"))
