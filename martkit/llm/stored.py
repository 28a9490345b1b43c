"""Tables written between two steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.tables import stored

__all__ = ["stored", "drop_stored"]


def drop_stored(spark: SparkSession, df: DataFrame) -> None:
    """Remove a table that ``stored`` wrote and nothing reads any more."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
