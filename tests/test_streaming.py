"""Streams over small landed files built here: arrival order, replays and restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tickerpulse.operators.activity import daily_sentiment
from tickerpulse.schemas import MESSAGES, PARAMETERS, PAYLOADS, PRICE_FEED, PRICE_HISTORY, SYMBOLS
from tickerpulse.streaming.bars import run_bar_stream
from tickerpulse.streaming.messages import run_message_stream
from tickerpulse.streaming.sentiment import run_daily_sentiment_stream

D = dt.date
T = dt.datetime


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def symbols_df(spark, rows):
    full = [(i, None, None, code, None, "active", ex, tk, True, T(2020, 1, 1), None) for i, code, ex, tk in rows]
    return spark.createDataFrame(full, SYMBOLS)


def test_bar_stream_order_restart_and_replay(spark):
    history = spark.createDataFrame([
        (D(2024, 6, 3), 1.0, 1.0, 1.0, 1.0, 10, "a", 1.0, 10.0, None, None, None),
        (D(2024, 6, 5), 2.0, 2.0, 2.0, 2.0, 10, "a", 2.0, 20.0, None, None, None),
    ], PRICE_HISTORY)
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a"), (2, "B-2", "usotc", "b"), (3, "C-3", "nasdaq", "c")])
    parameters = spark.createDataFrame([("price_as_of", None, D(2024, 7, 1))], PARAMETERS)
    landing, state, ckpt = scratch(), scratch(), scratch()
    t1, t2, t3 = T(2024, 6, 10), T(2024, 6, 11), T(2024, 6, 12)
    land(spark, [(D(2024, 6, 6), 3.0, 3.0, 3.0, 3.0, 10, "a", t1),
                 (D(2024, 6, 20), 1.0, 1.0, 1.0, 1.0, 5, "b", t1),
                 (D(2024, 7, 1), 1.0, 1.0, 1.0, 1.0, 6, "b", t1),       # new ticker keeps its unfinished bar
                 (D(2024, 6, 6), 3.0, 3.0, 3.0, 3.0, 10, "c", t1)], PRICE_FEED, landing)   # not in the universe
    first = run_bar_stream(spark, landing, history, symbols, parameters, state, ckpt)
    assert first.count() == 5
    land(spark, [(D(2024, 6, 4), 9.0, 9.0, 9.0, 9.0, 10, "a", t2),          # older than a's latest: dropped
                 (D(2024, 6, 7), 4.0, 4.0, 4.0, 4.0, 10, "a", t2),
                 (D(2024, 6, 7), 4.0, 4.0, 4.0, 4.0, 99, "a", t2),          # conflict: higher volume wins
                 (D(2024, 6, 21), 1.0, 1.0, 1.0, 1.0, 5, "b", t2)], PRICE_FEED, landing)  # b is at 2024-07-01
    land(spark, [(D(2024, 7, 1), 5.0, 5.0, 5.0, 5.0, 10, "a", t3),          # known ticker's unfinished bar
                 (D(2024, 6, 8), 5.0, 5.0, 5.0, 5.0, 10, "a", t3)], PRICE_FEED, landing)
    result = run_bar_stream(spark, landing, history, symbols, parameters, state, ckpt)
    want = [
        (D(2024, 6, 3), 1.0, 1.0, 1.0, 1.0, 10, "a", 1.0, 10.0),
        (D(2024, 6, 5), 2.0, 2.0, 2.0, 2.0, 10, "a", 2.0, 20.0),
        (D(2024, 6, 6), 3.0, 3.0, 3.0, 3.0, 10, "a", 3.0, 30.0),
        (D(2024, 6, 7), 4.0, 4.0, 4.0, 4.0, 99, "a", 4.0, 396.0),
        (D(2024, 6, 8), 5.0, 5.0, 5.0, 5.0, 10, "a", 5.0, 50.0),
        (D(2024, 6, 20), 1.0, 1.0, 1.0, 1.0, 5, "b", 1.0, 5.0),
        (D(2024, 7, 1), 1.0, 1.0, 1.0, 1.0, 6, "b", 1.0, 6.0),
    ]
    assert_same_rows(spark_rows(result), want, "bars after restart")
    replay = run_bar_stream(spark, landing, history, symbols, parameters, state, ckpt)
    assert_same_rows(spark_rows(replay), want, "bars after replay")


def test_bar_stream_equals_one_batch(spark):
    history = spark.createDataFrame([(D(2024, 6, 5), 2.0, 2.0, 2.0, 2.0, 10, "a", 2.0, 20.0, None, None, None)],
                                    PRICE_HISTORY)
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a")])
    parameters = spark.createDataFrame([("price_as_of", None, D(2024, 7, 1))], PARAMETERS)
    rows = [(D(2024, 6, 9), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 6, 10)),
            (D(2024, 6, 8), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 6, 11)),
            (D(2024, 6, 10), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 6, 12))]
    split, whole = scratch(), scratch()
    for r in rows:
        land(spark, [r], PRICE_FEED, split)
    land(spark, rows, PRICE_FEED, whole)
    a = run_bar_stream(spark, split, history, symbols, parameters, scratch(), scratch())
    b = run_bar_stream(spark, whole, history, symbols, parameters, scratch(), scratch())
    assert_same_rows(spark_rows(a), spark_rows(b), "batching")
    assert sorted(r.date for r in a.collect()) == [D(2024, 6, 5), D(2024, 6, 9), D(2024, 6, 10)]


def test_message_stream_applies_only_while_pending(spark):
    messages = spark.createDataFrame([
        (1, None, None, None, None, None, None),
        (1, None, None, None, None, None, None),
        (2, None, None, None, None, None, None),
        (3, "Active", "A-1", T(2024, 1, 1), 0.5, 0.5, T(2024, 1, 2)),
    ], MESSAGES)
    symbols = symbols_df(spark, [(7, "A-1", "usotc", "a")])
    landing, state, ckpt = scratch(), scratch(), scratch()
    # Payload texts below are made up for the test.
    land(spark, [(1, T(2024, 6, 1), '{"board_code": "New-Board-NB-9"}'),
                 (2, T(2024, 6, 1), '{"status": "Deleted"}'),
                 (3, T(2024, 6, 1), '{"status": "Deleted"}')], PAYLOADS, landing)
    land(spark, [(1, T(2024, 6, 2), '{"status": "Active", "sentiment_polarity": "0.25"}'),
                 (2, T(2024, 6, 2), '{"status": "Active"}'),
                 (4, T(2024, 6, 2), '{"status": "Active"}')], PAYLOADS, landing)
    new_messages, new_symbols = run_message_stream(spark, landing, messages, symbols, state, ckpt)
    got = {r.message_id: r for r in new_messages.collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].status, got[1].board_code, got[1].sentiment_polarity) == ("Active", "New-Board-NB-9", 0.25)
    assert got[1].updated_date == T(2024, 7, 1)
    assert got[2].status == "Deleted"
    assert got[3].status == "Active" and got[3].updated_date == T(2024, 1, 2)
    added = new_symbols.where(F.col("board_code") == "New-Board-NB-9").collect()
    assert len(added) == 1 and added[0].symbol_id == 8 and added[0].name == "New Board"


def test_payloads_of_one_file_are_parsed_by_many_tasks(spark, monkeypatch):
    from tickerpulse.streaming import messages as stream

    parts, apply = [], stream.arrival_patches

    def counted(pending, payloads):
        parts.append(payloads.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).filter(bool).count())
        return apply(pending, payloads)

    monkeypatch.setattr(stream, "arrival_patches", counted)
    log = spark.createDataFrame([(i, None, None, None, None, None, None) for i in range(100)], MESSAGES)
    landing = scratch()
    # Payload texts below are made up for the test.
    land(spark, [(i, T(2024, 6, 1), '{"status": "Active"}') for i in range(100)], PAYLOADS, landing)
    new, _ = run_message_stream(spark, landing, log, symbols_df(spark, [(1, "A-1", "usotc", "a")]), scratch(), scratch())
    assert new.where("status = 'Active'").count() == 100
    assert len(parts) == 1 and parts[0] > 1


def test_daily_sentiment_stream_equals_batch_with_late_and_repeated_rows(spark):
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a"), (2, "B-2", "usotc", "b"), (3, "C-3", "usotc", None)])
    rows = [
        (10, "Active", "A-1", T(2024, 5, 1, 9), 0.5, 0.1, None),
        (11, "Active", "A-1", T(2024, 5, 1, 10), None, 0.3, None),
        (12, "Active", "B-2", T(2024, 5, 1, 11), -0.25, 0.0, None),
        (13, "Deleted", "C-3", T(2024, 5, 1, 11), None, None, None),
        (20, "Active", "B-2", T(2024, 5, 2, 11), 0.0, 0.0, None),
        (21, "Active", "A-1", T(2023, 1, 3, 8), 0.75, 0.5, None),  # late: dated long before its neighbours
        (12, "Active", "B-2", T(2024, 5, 1, 11), -0.25, 0.0, None),  # a repeated row
        (22, None, None, None, None, None, None),
    ]
    landing, out, ckpt = scratch(), scratch(), scratch()
    for chunk in (rows[:3], rows[3:6], rows[6:]):
        land(spark, chunk, MESSAGES, landing)
    streamed = run_daily_sentiment_stream(spark, landing, symbols, f"{out}/result.parquet", ckpt)
    batch = daily_sentiment(spark.createDataFrame(rows, MESSAGES), symbols).select(*streamed.columns)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "stream vs batch")
    got = {(r.ticker, r.date): r for r in streamed.collect()}
    assert got[("a", D(2024, 5, 1))].posts == 2 and got[("a", D(2024, 5, 1))].sentiment_polarity == 0.5
    assert got[("a", D(2023, 1, 3))].posts == 1
    assert got[("b", D(2024, 5, 1))].posts == 1


def test_daily_sentiment_stream_restart(spark):
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a"), (2, "B-2", "usotc", "b")])
    rows = [(i, "Active", "A-1" if i % 3 else "B-2", T(2024, 1 + i % 4, 1 + i % 5, 12), (i % 5) / 4.0, 0.5, None)
            for i in range(40)] + [(3, "Active", "A-1", T(2024, 4, 4, 12), 0.75, 0.5, None)]
    rows = [r for r in rows if r[0] != 3] + [(3, "Active", "A-1", T(2024, 4, 4, 12), 0.75, 0.5, None)] * 2
    landing, out, ckpt = scratch(), scratch(), scratch()
    land(spark, rows[:20], MESSAGES, landing)
    run_daily_sentiment_stream(spark, landing, symbols, f"{out}/r.parquet", ckpt)
    land(spark, rows[20:], MESSAGES, landing)
    streamed = run_daily_sentiment_stream(spark, landing, symbols, f"{out}/r.parquet", ckpt)
    batch = daily_sentiment(spark.createDataFrame(rows, MESSAGES), symbols).select(*streamed.columns)
    assert_same_rows(spark_rows(streamed), spark_rows(batch), "after restart")


def test_daily_sentiment_stream_keeps_no_ids_in_a_state_store(spark):
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a")])
    rows = [(i, "Active", "A-1", T(2024, 1, 1, 12), 0.5, 0.5, None) for i in range(3)]
    landing, out, ckpt = scratch(), scratch(), scratch()
    for chunk in (rows[:2], rows[1:]):  # the second arrival repeats a message of the first
        land(spark, chunk, MESSAGES, landing)
    streamed = run_daily_sentiment_stream(spark, landing, symbols, f"{out}/r.parquet", ckpt)
    assert [r.posts for r in streamed.collect()] == [3]
    assert os.path.isdir(f"{ckpt}/commits") and not os.path.exists(f"{ckpt}/state")


def test_message_stream_restart_equals_single_run(spark):
    messages = spark.createDataFrame([(i, None, None, None, None, None, None) for i in range(1, 6)], MESSAGES)
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a")])
    # Payload texts below are made up for the test.
    first = [(1, T(2024, 6, 1), '{"status": null, "board_code": "A-1"}'), (2, T(2024, 6, 1), '{"status": "Active"}')]
    second = [(1, T(2024, 6, 2), '{"status": "Active"}'), (2, T(2024, 6, 2), '{"status": "Deleted"}'),
              (3, T(2024, 6, 2), '{"status": "Active", "board_code": "Q-Q-7"}'),
              (3, T(2024, 6, 2), '{"status": "Deleted"}')]
    split, state, ckpt = scratch(), scratch(), scratch()
    land(spark, first, PAYLOADS, split)
    run_message_stream(spark, split, messages, symbols, state, ckpt)
    land(spark, second, PAYLOADS, split)
    m1, s1 = run_message_stream(spark, split, messages, symbols, state, ckpt)
    whole = scratch()
    land(spark, first + second, PAYLOADS, whole)
    m2, s2 = run_message_stream(spark, whole, messages, symbols, scratch(), scratch())
    assert_same_rows(spark_rows(m1), spark_rows(m2), "messages")
    assert_same_rows(spark_rows(s1), spark_rows(s2), "symbols")
    got = {r.message_id: r for r in m1.collect()}
    assert (got[1].status, got[1].board_code) == ("Active", "A-1")
    assert got[2].status == "Active"
    # Two payloads arrive together for id 3: the greater text counts last, and both apply.
    assert (got[3].status, got[3].board_code) == ("Deleted", "Q-Q-7")
    assert got[4].status is None and got[4].updated_date is None


def test_message_stream_takes_in_placeholders_added_to_the_log(spark):
    log = scratch() + "/messages.parquet"
    spark.createDataFrame([(1, None, None, None, None, None, None)], MESSAGES).write.parquet(log)
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a")])
    landing, state, ckpt = scratch(), scratch(), scratch()
    # Payload texts below are made up for the test.
    land(spark, [(1, T(2024, 6, 1), '{"status": "Active"}')], PAYLOADS, landing)
    messages = spark.read.schema(MESSAGES).parquet(log)
    run_message_stream(spark, landing, messages, symbols, state, ckpt, log_path=log)
    spark.createDataFrame([(2, None, None, None, None, None, None)], MESSAGES).write.mode("append").parquet(log)
    land(spark, [(2, T(2024, 6, 2), '{"status": "Deleted"}'), (1, T(2024, 6, 2), '{"status": "Deleted"}')],
         PAYLOADS, landing)
    result, _ = run_message_stream(spark, landing, messages, symbols, state, ckpt, log_path=log)
    got = {r.message_id: r.status for r in result.collect()}
    assert got == {1: "Active", 2: "Deleted"}


def test_message_tables_are_current_after_each_arrival(spark):
    messages = spark.createDataFrame([(i, None, None, None, None, None, None) for i in (1, 2, 5_000_000)], MESSAGES)
    symbols = symbols_df(spark, [(1, "A-1", "usotc", "a")])
    landing, state, ckpt, out = scratch(), scratch(), scratch(), scratch()

    def current():
        rows = spark.read.schema(MESSAGES).parquet(f"{out}/messages.parquet").collect()
        boards = spark.read.schema(SYMBOLS).parquet(f"{out}/symbols.parquet").collect()
        return {r.message_id: r.status for r in rows}, sorted(r.board_code for r in boards)

    run_message_stream(spark, landing, messages, symbols, state, ckpt, output_root=out)
    assert current() == ({1: None, 2: None, 5_000_000: None}, ["A-1"])
    # Payload texts below are made up for the test.
    land(spark, [(1, T(2024, 6, 1), '{"status": "Active", "board_code": "New-NB-9"}')], PAYLOADS, landing)
    run_message_stream(spark, landing, messages, symbols, state, ckpt, output_root=out)
    assert current() == ({1: "Active", 2: None, 5_000_000: None}, ["A-1", "New-NB-9"])
    land(spark, [(5_000_000, T(2024, 6, 2), '{"status": "Deleted"}')], PAYLOADS, landing)
    run_message_stream(spark, landing, messages, symbols, state, ckpt, output_root=out)
    after = ({1: "Active", 2: None, 5_000_000: "Deleted"}, ["A-1", "New-NB-9"])
    assert current() == after
    # A write that broke off leaves a partition without its rows; repeated batches restore it.
    spark.createDataFrame([], MESSAGES).write.mode("overwrite").parquet(f"{out}/messages.parquet/id_range=0")
    assert current()[0] == {5_000_000: "Deleted"}
    run_message_stream(spark, landing, messages, symbols, state, scratch(), output_root=out)
    assert current() == after


def test_saved_parts_are_read_in_their_newest_version_only(spark, target_root):
    from tickerpulse.schemas import _schema
    from tickerpulse.streaming.common import latest_parts, save_parts

    schema = _schema("value bigint")
    for batch, parts in enumerate([["a", "b", "c"], ["a"], [], ["a", "c"]]):
        save_parts(spark.createDataFrame([(p, batch) for p in parts], "part string, value long"), target_root, "rows", "part", batch)
    rows, found = latest_parts(spark, target_root, "rows", schema, "part", ["a", "b", "d"], 4)
    assert sorted(found) == ["a", "b"] and sorted(r.value for r in rows.collect()) == [0, 3]
    assert len(rows.inputFiles()) == 2
    assert latest_parts(spark, target_root, "rows", schema, "part", ["a"], 3)[0].first().value == 1
    assert latest_parts(spark, target_root, "rows", schema, "part", ["a"], 0)[1] == []
