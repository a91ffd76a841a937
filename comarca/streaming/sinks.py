"""An idempotent, append-only table for ``foreachBatch`` output, with commit markers.

Each micro-batch writes its rows to a fresh ``batch=<id>/attempt=<uuid>`` folder
and then a one-row commit marker for that batch and attempt. Readers use only
committed attempts, one per batch, so a batch replayed after a failure (same id,
same rows) is never counted twice, an interrupted write is never seen, and no file
is ever deleted. ``latest`` gives the newest committed row per key, which turns the
log of updates into an upserted table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class CommittedLog:
    """Append-only table of micro-batch outputs under ``path``."""

    def __init__(self, path: str):
        self.path = path
        self.data = os.path.join(path, "data")
        self.commits = os.path.join(path, "commits")

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(os.path.join(self.data, f"batch={batch_id}", f"attempt={attempt}"))
        marker = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
        marker.coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(self.commits, f"batch={batch_id}", f"attempt={attempt}")
        )

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """All committed rows with their ``batch`` id (empty with ``schema`` if none)."""
        try:
            commits = spark.read.parquet(self.commits).select("batch", "attempt")
            data = spark.read.parquet(self.data)
        except AnalysisException:
            return spark.createDataFrame([], f"{schema}, batch long")
        chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return data.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")

    def latest(self, spark: SparkSession, keys: Sequence[str], schema: str) -> DataFrame:
        """The newest committed row per key (nulls in keys compare equal)."""
        rows = self.rows(spark, schema)
        values = [c for c in rows.columns if c not in keys and c != "batch"]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
