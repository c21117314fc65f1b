"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadlens.session import new_workspace


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written rows.

    Cuts the lineage, so a lost executor costs only the tasks of the current stage.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Successive:
    """Tables of an iteration: each new one is written whole, then takes the place of the one before."""

    def __init__(self, label: str):
        self._label, self._path = label, None

    def write(self, df: DataFrame) -> DataFrame:
        path, before = new_workspace(df.sparkSession, self._label), self._path
        df.write.option("compression", "zstd").parquet(path)
        self._path = path
        if before is not None:
            jvm = df.sparkSession.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return df.sparkSession.read.schema(df.schema).parquet(path)
