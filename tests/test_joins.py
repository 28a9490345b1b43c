from pyspark.sql import functions as F

from martkit.operators import joins
from tests.helpers import rows


def test_hot_keys_bounded_and_salted_join_equals_plain_join(spark):
    # one key on half of the rows, others spread thin; a null key too
    lines = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT"))
         .when(F.col("id") % 997 == 0, F.lit(None))
         .otherwise((F.col("id") % 300).cast("string")).alias("code"),
        F.col("id"))
    dim = spark.range(310).select(F.col("id").cast("string").alias("dim_code"),
                                  (F.col("id") * 10).alias("attr")) \
        .unionByName(spark.createDataFrame([("HOT", 1)], "dim_code string, attr long"))
    hot = joins.hot_keys(lines, "code", fraction=0.01)
    assert hot == ["HOT"]
    assert len(joins.hot_keys(lines, "code", fraction=0.4)) <= 2
    salted = joins.salted_join(lines, "code", dim, "dim_code", hot, buckets=8)
    plain = lines.join(dim, lines["code"] == dim["dim_code"], "inner").drop("dim_code")
    assert sorted(rows(salted.select("id", "code", "attr"))) == sorted(rows(plain.select("id", "code", "attr")))
    assert salted.count() == lines.filter(F.col("code").isNotNull()).count()
