"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from transcripta.functions.tasks import ship_package
from transcripta.session import checkpoint_root


class Scratch:
    """Tables of one run, under a new folder of the shared checkpoint folder.

    A written table cuts the lineage: later steps read it again instead of
    repeating the work, also after an executor is lost.
    """

    def __init__(self, spark: SparkSession, name: str):
        ship_package()
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.root}/{self.n}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
