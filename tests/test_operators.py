"""Generic operators against plain Spark windows on made-up data with a hot key, nulls and ties."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketlens.operators.dedup import newest_first, pick_per_key
from ticketlens.operators.neighbours import with_max_before, with_next, with_previous
from ticketlens.operators.numbering import number_rows


def _events(spark):
    # Made-up rows: key "hot" holds most rows; some keys and order values are null.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 7, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))).alias("k"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 500).alias("o1"),
        F.col("id").alias("o2"),
        (F.col("id") * 7 % 1000).alias("v"))
    return rows


def test_previous_and_position_match_a_window(spark):
    df = _events(spark)
    got = {r["o2"]: (r["_pos"], r["_prev_v"]) for r in
           with_previous(df, ["k"], ["o1", "o2"], ["v"], partitions=16).collect()}
    w = Window.partitionBy("k").orderBy(F.col("o1").asc_nulls_first(), "o2")
    expected = {r["o2"]: (r["p"], r["pv"]) for r in
                df.select("o2", F.row_number().over(w).alias("p"), F.lag("v").over(w).alias("pv")).collect()}
    assert got == expected


def test_next_matches_a_window(spark):
    df = _events(spark)
    got = {r["o2"]: (r["_next"], r["_next_exists"]) for r in
           with_next(df, "k", ["o1", "o2"], "v", partitions=16).collect()}
    w = Window.partitionBy("k").orderBy(F.col("o1").asc_nulls_first(), "o2")
    expected = {r["o2"]: (r["n"], r["e"]) for r in df.select(
        "o2", F.lead("v").over(w).alias("n"), F.lead(F.lit(True)).over(w).isNotNull().alias("e")).collect()}
    assert got == expected


def test_max_before_matches_a_window(spark):
    df = _events(spark)
    got = {r["o2"]: r["_max_before"] for r in with_max_before(df, ["k"], ["o1", "o2"], "v", partitions=16).collect()}
    w = (Window.partitionBy("k").orderBy(F.col("o1").asc_nulls_first(), "o2")
         .rowsBetween(Window.unboundedPreceding, -1))
    expected = {r["o2"]: r["m"] for r in df.select("o2", F.max("v").over(w).alias("m")).collect()}
    assert got == expected


def test_global_numbering_and_pick_per_key(spark):
    df = _events(spark)
    numbered = number_rows(df, [F.col("o2")], "n", partitions=16).collect()
    assert sorted((r["o2"], r["n"]) for r in numbered) == [(i, i + 1) for i in range(3000)]
    picked = {r["k"]: r["o2"] for r in pick_per_key(df.withColumn("t", F.timestamp_seconds("v")), ["k"],
                                                    [newest_first("t"), F.col("o2")]).collect()}
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), "o2")
    expected = {r["k"]: r["o2"] for r in df.withColumn("r", F.row_number().over(w)).filter("r = 1").collect()}
    assert picked == expected
