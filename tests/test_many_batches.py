"""Tables with thousands of small deliveries."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from martkit.sources.feeds import select_batches
from martkit.sources.tables import rewrite_partitioned, write_partitions

FIRST = dt.date(2000, 1, 1)


def test_thousands_of_batches_are_selected_by_a_short_condition(spark):
    days = [FIRST + dt.timedelta(n) for n in range(3000)]
    lines = spark.createDataFrame([(days[7], 3), (days[7], 4), (days[2999], 4), (days[2999], 3)],
                                  "ingestion_date date, ingestion_hour int")
    asked = [(day, 3 + n % 2) for n, day in enumerate(days)]
    found = select_batches(lines, asked, ("ingestion_date", "ingestion_hour")).collect()
    assert sorted(map(tuple, found)) == [(days[7], 4), (days[2999], 4)]


def test_small_partitions_are_written_by_several_tasks(spark, scratch):
    rows = spark.range(5000).select(F.sha1(F.col("id").cast("string")).alias("id"),
                                    F.date_add(F.lit(FIRST), (F.col("id") % 100).cast("int")).alias("day"))
    least = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for name, write in (("some", write_partitions), ("whole", rewrite_partitioned)):
        write(rows.repartition(4), f"{scratch}/{name}", ["day"])
        files = glob.glob(f"{scratch}/{name}/day=*/*.parquet")
        assert len(files) == 100  # none is split
        assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
        assert spark.read.parquet(f"{scratch}/{name}").count() == 5000
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize") == least


def test_only_large_partitions_are_split_when_written(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 4).select("id", (F.col("id") % 100).alias("day"))
        rewrite_partitioned(rows, f"{scratch}/even", ["day"])
    finally:
        spark.conf.set(size, before)
    # Each day has some 20 kB, but the days that share one of the session's 8 groups have more than 100.
    assert len(glob.glob(f"{scratch}/even/day=*/*.parquet")) < 150
    assert spark.read.parquet(f"{scratch}/even").count() == 200_000


def test_rows_that_are_together_stay_in_their_tasks(spark, scratch):
    rows = spark.range(0, 8, 1, 4).select("id", (F.col("id") / 4).cast("int").alias("day"))
    write_partitions(rows, f"{scratch}/days", ["day"], together=True)
    assert len(glob.glob(f"{scratch}/days/day=*/*.parquet")) == 4
    assert spark.read.parquet(f"{scratch}/days").count() == 8
