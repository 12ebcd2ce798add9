"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from record_bridge.session import new_run_dir


class Scratch:
    """Writes tables under one fresh folder, so later steps reread them instead of recomputing.

    A written table cuts the lineage and survives lost executors. ``drop`` deletes a table this
    object wrote, once no step needs it any more; a table that the caller's result still reads
    stays in the work folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)

    def write(self, df: DataFrame, table: str, compression: str = "zstd") -> DataFrame:
        path = f"{self.root}/{table}"
        df.write.option("compression", compression).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
            path.getFileSystem(conf).delete(path, True)
