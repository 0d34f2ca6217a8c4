"""The filter in front of the join of near duplicates."""

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import near_duplicates


def test_the_filter_keeps_every_wanted_row_and_drops_most_others(spark):
    rows = spark.range(-50_000, 50_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    keys = rows.where("doc_id % 97 = 0").select("doc_id")
    kept = near_duplicates.probably_in(rows, "doc_id", keys)
    assert kept.columns == rows.columns
    assert kept.join(keys, "doc_id", "left_semi").count() == keys.count() <= kept.count() < keys.count() + 50
    assert near_duplicates.probably_in(rows, "doc_id", keys.limit(0)).count() == 0


def test_a_threshold_below_the_layout_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), percent=70)
