"""Table storage on Parquet folders.

Two write disciplines:

* **Partitioned layer tables** (bronze, silver): a write replaces only the
  partitions present in the data (dynamic partition overwrite), so landing a
  delivery again is idempotent and other deliveries survive.  A full rebuild
  uses ``rewrite_partitioned``.
* **Published tables** (gold): a build writes its tables to new folders and
  then appends one commit record, which names the folders of every gold table.
  Readers resolve the newest record once, so they never see tables of two
  builds together, and a build that stops half-way is simply never published.
  A table can consist of parts; a later build then writes some parts anew
  and takes over the others.  Older builds stay on disk until an operator
  prunes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martkit.session import new_build_id, run_dir

COMMITS = "_commits"

# Groups that the partitions of a table are dealt into before they are written.
PARTITION_GROUPS = 1000


def _cluster(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The rebalance hint hash-clusters by ``by`` and lets adaptive execution
    size the writer tasks: small table partitions are merged into one task,
    and an oversized one (a backfill batch holding a third of all rows) is
    split over many tasks instead of funnelling through one writer.  Each piece
    of a split group holds rows of all its table partitions and opens a file for
    each, so groups are kept small: only table partitions that are large themselves are split."""
    return df.hint("rebalance", PARTITION_GROUPS, *by)


@contextmanager
def all_cores_write(spark: SparkSession) -> Iterator[None]:
    """Let all cores share the writing of many small partitions.

    Opening thousands of files takes far longer than filling them, while
    adaptive execution merges writers until each has a megabyte of rows."""
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(least)
    spark.conf.set(least, "16k")
    try:
        yield
    finally:
        spark.conf.set(least, before)


def write_partitions(df: DataFrame, path: str, by: Sequence[str], together: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; keep the others.

    If the rows of a partition are ``together`` in few tasks already, none is moved."""
    with all_cores_write(df.sparkSession):
        ((df if together else _cluster(df, by))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))


def rewrite_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the whole partitioned table (partitions absent from ``df`` go)."""
    with all_cores_write(df.sparkSession):
        (_cluster(df, by)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*by).parquet(path))


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], stamps: Iterable[tuple]) -> None:
    """Replace the partitions ``stamps``, also those for which ``df`` has no row
    left; keep the others.  Partitions that still hold their old files after the
    write got no row, so ``df`` is computed only once."""
    stamps = {tuple(s) for s in stamps}
    before = _files(df, path, by, stamps)
    write_partitions(df, path, by)
    after = _files(df, path, by, stamps) if before else {}
    clear_partitions(df, path, by, [s for s in stamps if before.get(s) and before[s] == after.get(s)])


def _files(like: DataFrame, path: str, by: Sequence[str], stamps: set[tuple]) -> dict[tuple, set[str]]:
    """The names of the files in some partitions that have rows."""
    types = {f.name: f.dataType for f in like.schema.fields}
    schema = StructType([StructField(c, types[c]) for c in by])
    table = if_exists(lambda: like.sparkSession.read.schema(schema).parquet(path))
    found: dict[tuple, set[str]] = {}
    if table is not None and stamps:
        names = table.where(F.col(by[0]).isin([*{s[0] for s in stamps}])).select(*by, "_metadata.file_name").distinct()
        for *stamp, name in names.collect():
            found.setdefault(tuple(stamp), set()).add(name)
    return {s: found[s] for s in stamps if s in found}


def clear_partitions(like: DataFrame, path: str, by: Sequence[str], stamps: Iterable[tuple]) -> None:
    """Leave the given partitions without rows: deliveries of which nothing remains."""
    nothing = like.drop(*by).limit(0)
    for stamp in stamps:
        folder = "/".join(f"{c}={v}" for c, v in zip(by, stamp, strict=True))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its folder does not exist yet.
    Any other fault is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned table; columns come back in ``schema`` order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


# Rows that one task writes, at least, when rows are split into parts where they are.
ROWS_PER_WRITER = 1_000_000


def write_build(df: DataFrame, root: str, name: str, part: Column | None = None, rows: int | None = None) -> dict:
    """Write a build of gold table ``name`` that nobody reads yet; ``publish``
    takes what this returns.  ``part`` splits the table into parts.

    Rows are first brought together by part, which moves all of them.  If ``rows``
    says about how many there are, each task splits up its own instead: every
    part then gets a file from each task, which suits a large table of few parts."""
    folder = f"{name}/{new_build_id()}"
    if part is None:
        df.write.mode("errorifexists").parquet(f"{root}/{folder}")
        return {"schema": df.schema.json(), "folders": {"": folder}}
    parted = df.withColumn("_part", part.cast("string"))
    if rows is None:
        parted = _cluster(parted, ["_part"])
    else:
        parted = parted.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, 1 + rows // ROWS_PER_WRITER))
    parted.write.mode("errorifexists").partitionBy("_part").parquet(f"{root}/{folder}")
    written = df.sparkSession.read.schema("_part string").parquet(f"{root}/{folder}").distinct().collect()
    return {"schema": df.schema.json(), "folders": {r[0]: f"{folder}/_part={r[0]}" for r in written}}


def publish(spark: SparkSession, root: str, tables: dict[str, dict]) -> None:
    """Publish tables together by one commit record; others stay as they are.

    The record is one small file, appended after all data is committed."""
    build = new_build_id()
    rows = [(build, name, t["schema"], t["folders"]) for name, t in (published(spark, root) | tables).items()]
    (spark.createDataFrame(rows, "build_id string, table_name string, schema string, folders map<string,string>")
     .coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}"))


def published(spark: SparkSession, root: str) -> dict[str, dict]:
    """All gold tables of the newest build: a few rows of metadata."""
    commits = if_exists(lambda: spark.read.parquet(f"{root}/{COMMITS}"))
    if commits is None:
        return {}
    newest = commits.agg(F.max("build_id")).first()[0]
    return {r.table_name: {"schema": r.schema, "folders": r.folders}
            for r in commits.where(F.col("build_id") == newest).select("table_name", F.col("schema"), "folders").collect()}


def read_build(spark: SparkSession, root: str, table: dict) -> DataFrame:
    """A table as written by ``write_build`` or named by ``published``."""
    schema = StructType.fromJson(json.loads(table["schema"]))
    if not table["folders"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in table["folders"].values()])


def publish_table(df: DataFrame, root: str, name: str) -> None:
    """Write a full build of table ``name`` and publish it."""
    publish(df.sparkSession, root, {name: write_build(df, root, name)})


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published build of ``name``."""
    tables = published(spark, root)
    if name not in tables:
        raise FileNotFoundError(f"table {name!r} has no published build under {root}")
    return read_build(spark, root, tables[name])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared directory and read
    it back.  Later steps then start from files, so they neither repeat the
    work nor depend on the executors that did it."""
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
