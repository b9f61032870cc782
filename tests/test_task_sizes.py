"""Rows of the message log are dealt out so that no task's share grows with the log."""

import datetime as dt
import glob
import re

from tickerpulse.operators import activity
from tickerpulse.operators.text import backfill_sentiment
from tickerpulse.plans.intake import ingest_messages
from tickerpulse.schemas import LEXICON, MESSAGE_TEXTS, MESSAGES, PAYLOADS, SYMBOLS
from tickerpulse.sources import TableStore, tables


def largest_part(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_backfill_holds_a_bounded_part_of_the_log_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 500, raising=False)
    log = spark.createDataFrame([(i, "Active", "A-1", dt.datetime(2024, 1, 1), None, 0.5, None) for i in range(5000)] * 2, MESSAGES)
    texts = spark.createDataFrame([(7, "moon")], MESSAGE_TEXTS)
    new = backfill_sentiment(log, texts, spark.createDataFrame([("moon", 0.5, 0.25)], LEXICON))
    assert new.count() == 5000
    assert [r.sentiment_polarity for r in new.where("message_id = 7").collect()] == [0.5]
    assert largest_part(new) < 500


def test_intake_holds_a_bounded_part_of_the_log_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 500, raising=False)
    log = spark.createDataFrame([(i, None, None, None, None, None, None) for i in range(5000)] * 2, MESSAGES)
    # The payload is made up for the test.
    payloads = spark.createDataFrame([(7, dt.datetime(2024, 6, 1), '{"status": "Active"}')], PAYLOADS)
    new, _ = ingest_messages(log, payloads, spark.createDataFrame([], SYMBOLS))
    assert new.count() == 5000
    assert [r.message_id for r in new.where("status = 'Active'").collect()] == [7]
    assert largest_part(new) < 500


def test_each_task_writes_one_range_of_the_log(spark, target_root, monkeypatch):
    monkeypatch.setattr(tables, "IDS_PER_RANGE", 100)
    log = spark.createDataFrame([(i, None, None, None, None, None, None) for i in range(250, 1450)], MESSAGES)
    log.write.parquet(f"{target_root}/old/messages.parquet")
    store = TableStore(spark, f"{target_root}/old", f"{target_root}/new")
    store.replace_ranges("messages", store.read("messages"))
    assert store.publish("messages").count() == 1200
    files = glob.glob(f"{target_root}/new/messages.parquet/id_range=*/part-*.parquet")
    tasks = [re.search(r"part-(\d+)", f)[1] for f in files]
    assert len(tasks) == len(set(tasks)) == 13
