"""Tables stored as folders, text with line breaks, and state after a replay."""

import json

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.canonical_json import json_string
from ticketlens.plans import ingest
from ticketlens.sources import formats
from ticketlens.streaming import landing, silver, status


@pytest.mark.parametrize("table, run", [
    ("event_landing", landing.event_stream_landing_job), ("event_landing", status.stream_latest_ticket_status_job),
    ("ticket_feed", silver.stream_silver_refine_job)])
def test_streams_read_one_file_and_a_folder_alike(spark, sample_dir, work_dir, table, run):
    spark.read.parquet(f"{sample_dir}/{table}.parquet").repartition(3).write.parquet(f"{work_dir}/{table}.parquet")
    one, folder = run(spark, sample_dir), run(spark, work_dir)
    assert one.count() == folder.count() > 0


def test_json_strings_escape_a_final_line_break(spark):
    texts = ["abc\n", "abc\r\n", "abc", "\n", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_string(F.col("t")).alias("j")).collect()
    assert all(r.j == json.dumps(r.t) for r in rows)


def test_array_file_may_start_with_a_blank_line(spark, work_dir):
    with open(f"{work_dir}/a.json", "w") as file:
        file.write('\n[{"a": 1},\n {"a": 2}]\n')
    schema = spark.createDataFrame([], "a long").schema
    assert sorted(r.a for r in formats.read_json(spark, f"{work_dir}/a.json", schema, one_array=True).collect()) == [1, 2]


def test_replay_leaves_the_newest_watermark_and_latest_runs(spark, sample_dir, work_dir):
    feed = spark.read.parquet(f"{sample_dir}/ticket_feed.parquet")
    ingest.ingest_batches_in_order(spark, feed, work_dir)
    runs = ingest.read_current(spark, f"{work_dir}/runs", ingest.RUN_COLUMNS)
    assert ingest.current_watermark(spark, work_dir) == runs.agg(F.max("watermark_after")).first()[0]
    hour = F.substring_index("batch_id", "-", -1)
    assert ingest.recent_runs(runs, 1).select(hour).first()[0] == runs.agg(F.max(hour)).first()[0]
