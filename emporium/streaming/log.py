"""An idempotent, batch-tagged log written from ``foreachBatch``.

Each micro-batch's rows go to ``<log>/batch_id=<n>/attempt=<id>/``.  A batch
counts once Spark's ``_SUCCESS`` marker exists in one of its attempts; if the
query restarts from its checkpoint and replays a batch that was already
written, the write is skipped, and an attempt that died half way is ignored.
Readers see every row of every finished batch exactly once, with its
``batch_id``.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self):
        return self._jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(self._conf)

    def _list(self, p: str) -> list[str]:
        fs = self._fs()
        jp = self._jvm.org.apache.hadoop.fs.Path(p)
        if not fs.exists(jp):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jp)]

    def _done(self, p: str) -> bool:
        return bool(self._fs().exists(self._jvm.org.apache.hadoop.fs.Path(f"{p}/_SUCCESS")))

    def finished_attempt(self, batch_id: int) -> str | None:
        base = f"{self.path}/batch_id={batch_id}"
        for name in sorted(self._list(base)):
            if name.startswith("attempt=") and self._done(f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch once; a replay of a finished batch writes nothing."""
        if self.finished_attempt(batch_id):
            return
        target = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write \
            .mode("errorifexists").parquet(target)

    def read(self) -> DataFrame:
        """Every row of every finished batch, with ``batch_id``."""
        paths = []
        for name in self._list(self.path):
            if name.startswith("batch_id="):
                done = self.finished_attempt(int(name.split("=", 1)[1]))
                if done:
                    paths.append(done)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        df = (self.spark.read.schema(self.schema).option("basePath", self.path)
              .parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("long")))
        return df.select(*[f.name for f in full.fields])
