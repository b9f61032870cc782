"""Landed-feed readers and the table store, on small files written here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tickerpulse.schemas import PRICE_FEED
from tickerpulse.sources import TableStore
from tickerpulse.sources.feeds import read_price_feed


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_feed_permissive_numbers_and_quarantine(spark):
    folder = scratch()
    # Rows below are made up for the test; the third has an unparseable close and the fourth no ticker.
    with open(os.path.join(folder, "bars.csv"), "w") as f:
        f.write("date,open,high,low,close,volume,ticker,landed_at\n")
        f.write("2024-06-03,1.0,2.0,0.5,1.5,100,acme,2024-06-04 01:00:00\n")
        f.write("2024-06-04,NaN,2.0,0.5,1.5,100,acme,2024-06-05 01:00:00\n")
        f.write("2024-06-05,1.0,2.0,0.5,abc,,acme,2024-06-06 01:00:00\n")
        f.write("2024-06-05,1.0,2.0,0.5,1.0,7,,2024-06-06 01:00:00\n")
    rows, quarantine = read_price_feed(spark, folder, fmt="csv")
    got = sorted(spark_rows(rows))
    assert [r[1] for r in got] == [1.0, None, 1.0]
    assert got[2][4] is None and got[2][5] is None
    assert got[0][7] == dt.datetime(2024, 6, 4, 1)
    assert quarantine.count() == 1 and rows.count() + quarantine.count() == 4


def test_table_store_replaces_and_appends_in_place(spark):
    root = scratch()
    feed = spark.createDataFrame([(dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, d, "a", dt.datetime(2024, 1, 9))
                                  for d in range(1, 4)], PRICE_FEED)
    feed.write.parquet(f"{root}/price_feed.parquet")
    store = TableStore(spark, root, root)
    doubled = store.read("price_feed").withColumn("volume", F.col("volume") * 2)
    written = store.replace("price_feed", doubled)
    assert sorted(r.volume for r in written.collect()) == [2, 4, 6]
    extra = spark.createDataFrame([(dt.date(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 9, "b", dt.datetime(2024, 1, 9))], PRICE_FEED)
    after = store.append("price_feed", extra)
    assert sorted(r.volume for r in after.collect()) == [2, 4, 6, 9]


def test_table_store_copies_on_first_append_elsewhere(spark):
    source, target = scratch(), scratch()
    spark.createDataFrame([(dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "a", dt.datetime(2024, 1, 9))],
                          PRICE_FEED).write.parquet(f"{source}/price_feed.parquet")
    store = TableStore(spark, source, target)
    extra = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 2, "a", dt.datetime(2024, 1, 9))], PRICE_FEED)
    after = store.append("price_feed", extra)
    assert sorted(r.volume for r in after.collect()) == [1, 2]
    after = store.publish("price_feed")
    assert_same_rows(spark_rows(TableStore(spark, target).read("price_feed")), spark_rows(after), "target table")
    assert TableStore(spark, source).read("price_feed").count() == 1


def test_command_line_runner_finds_and_saves_jobs(spark):
    import pytest

    from tests.conftest import data_root
    from tickerpulse.run import find_job, run_job

    target = scratch()
    result = run_job(spark, "first_trade_date", f"{data_root()}/sf0.001", target, save=True)
    saved = spark.read.parquet(f"{target}/first_trade_date.parquet")
    assert sorted(spark_rows(saved)) == sorted(spark_rows(result))
    with pytest.raises(SystemExit):
        find_job("TableStore")


def test_catch_up_queues_a_backlog_over_several_runs(spark):
    from tickerpulse.jobs.intake import catch_up_message_log
    from tickerpulse.schemas import MESSAGES, PARAMETERS, PROBES

    root, target = scratch(), scratch()
    spark.createDataFrame([(100, "Active", "A-1", None, None, None, None)] * 2, MESSAGES).write.parquet(f"{root}/messages.parquet")
    spark.createDataFrame([("max_post_number", 25000, None), ("price_as_of", None, dt.date(2024, 7, 1))],
                          PARAMETERS).write.parquet(f"{root}/parameters.parquet")
    spark.createDataFrame([(35000, "Active", dt.datetime(2024, 7, 1)), (46000, "Active", dt.datetime(2024, 7, 1)),
                           (47500, "active", dt.datetime(2024, 7, 1))], PROBES).write.parquet(f"{root}/probes.parquet")
    log = catch_up_message_log(spark, root, target_root=target)
    ids = [r.message_id for r in log.collect()]
    assert ids.count(100) == 2
    placeholders = sorted(i for i in ids if i != 100)
    assert placeholders == list(range(101, 46001))
    frontier = TableStore(spark, target).read("parameters").where("name = 'max_post_number'").first().value_int
    assert frontier == 46000


def test_csv_feed_in_ticker_folders(spark):
    folder = scratch()
    # Rows below are made up for the test.
    for ticker, rows in {"0007": ["2024-06-03,1.0,2.0,0.5,1.5,100,2024-06-04 01:00:00"],
                         "0042": ["2024-06-03,3.0,3.0,3.0,3.0,5,2024-06-04 01:00:00",
                                  "2024-06-04,3.0,3.0,3.0,abc,5,2024-06-05 01:00:00"]}.items():
        os.makedirs(os.path.join(folder, f"ticker={ticker}"))
        with open(os.path.join(folder, f"ticker={ticker}", "bars.csv"), "w") as f:
            f.write("date,open,high,low,close,volume,landed_at\n" + "\n".join(rows) + "\n")
    rows, quarantine = read_price_feed(spark, folder, fmt="csv", ticker_folders=True)
    assert rows.columns == PRICE_FEED.fieldNames()
    got = sorted((r.ticker, r.date.day, r.close) for r in rows.collect())
    assert got == [("0007", 3, 1.5), ("0042", 3, 3.0), ("0042", 4, None)]
    assert quarantine.count() == 0


def test_message_feed_from_json_lines(spark):
    import json

    from tickerpulse.sources.feeds import parse_message_feed, read_message_feed

    folder = scratch()
    # Payloads below are made up for the test; the second is cut off.
    lines = [{"message_id": 7, "fetched_at": "2024-06-01 10:00:00", "payload": '{"status": "Active", "board_code": "Zed-Z-9"}'},
             {"message_id": 8, "fetched_at": "2024-06-01 10:00:05", "payload": '{"status": "Act'}]
    with open(os.path.join(folder, "payloads.json"), "w") as f:
        f.write("\n".join(json.dumps(line) for line in lines) + "\n")
    typed = {r.message_id: r for r in parse_message_feed(read_message_feed(spark, folder, fmt="json")).collect()}
    assert (typed[7].parsed, typed[7].status, typed[7].board_code) == (True, "Active", "Zed-Z-9")
    assert typed[7].fetched_at == dt.datetime(2024, 6, 1, 10)
    assert typed[8].parsed is False and typed[8].status is None


def test_jobs_update_the_folder_they_read(spark):
    from tests.conftest import data_root
    from tickerpulse.jobs.prices import update_price_history
    from tickerpulse.jobs.refresh import end_to_end_refresh

    import shutil

    for spelling in ("{}", "file:{}", "{}/"):
        root = f"{scratch()}/tables"
        shutil.copytree(f"{data_root()}/sf0.001", root)
        os.chmod(root, 0o755)  # the tables may be read-only, their copy is not
        before = spark.read.parquet(f"{root}/price_history.parquet").count()
        assert update_price_history(spark, root, spelling.format(root)).count() > before
        again = update_price_history(spark, root, spelling.format(root)).count()
        assert spark.read.parquet(f"{root}/price_history.parquet").count() == again
    assert end_to_end_refresh(spark, root, root).count() > 0


def test_failed_write_leaves_the_old_table(spark):
    import pytest

    root = scratch()
    spark.range(5).write.parquet(f"{root}/numbers.parquet")
    store = TableStore(spark, root, root)
    with pytest.raises(Exception):
        store.publish("numbers", store.read("numbers").selectExpr("raise_error('made up for the test') as id"))
    assert TableStore(spark, root).read("numbers").count() == 5
    assert store.publish("numbers", store.read("numbers").where("id < 2")).count() == 2


def test_payload_is_exactly_one_object(spark):
    from pyspark.sql import functions as F
    from tickerpulse.functions.payloads import parse_payload

    # Made-up payloads: whole ones, then two values, trailing junk and a cut-off one.
    texts = {'{"status":"a"}\n': True, ' {"status":"a"} ': True, '{"a":1} {"b":2}': False, '{"a":1} junk}': False,
             '{"a":1},{"b":2}': False, '{"a":1': False, '[1]': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.o for r in rows.select("t", parse_payload(F.col("t")).is_object.alias("o")).collect()} == texts
    values = [("NaN", None), ("0.5f", None), ("0.5", 0.5), ("-1e-1", -0.1)]
    rows = spark.createDataFrame([('{"sentiment_polarity":"%s","message_date":"2024-01-01 00:00:00\\n"}' % v,) for v, _ in values], "t string")
    parsed = parse_payload(F.col("t"))
    got = rows.select(parsed.values["sentiment_polarity"].alias("p"), parsed.values["message_date"].alias("d")).collect()
    assert [(r.p, r.d) for r in got] == [(want, None) for _, want in values]


def test_interrupted_publish_is_finished_by_the_next_run(spark, monkeypatch):
    import pytest

    root = scratch()
    for name in ("numbers", "others"):
        spark.range(5).write.parquet(f"{root}/{name}.parquet")
    move, moved = TableStore._move, []

    def stops(store, old, new):
        if "_ready" in old and "_previous" not in new:
            moved.append(new)
            if len(moved) == stop_at:
                raise OSError("made up for the test")
        move(store, old, new)

    for stop_at, size in ((1, 2), (2, 3)):
        store, moved = TableStore(spark, root, root), []
        for name in ("numbers", "others"):
            store.replace(name, spark.range(size))
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "_move", stops)
            with pytest.raises(OSError):
                store.publish("numbers")
        after = TableStore(spark, root)
        assert after.read("numbers").count() == after.read("others").count() == size


def test_intake_rewrites_only_touched_ranges(spark):
    from tickerpulse.jobs.intake import ingest_messages
    from tickerpulse.schemas import MESSAGES, PAYLOADS, SYMBOLS

    root = scratch()
    # Made-up log over three ranges of ids, each with pending ids.
    rows = [(i, None, None, None, None, None, None) for i in (5, 6, 1_000_005, 1_000_006, 2_000_005, 2_000_005)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{root}/messages.parquet")
    spark.createDataFrame([], SYMBOLS).write.parquet(f"{root}/symbols.parquet")

    def files():
        return {os.path.join(f, n): os.stat(os.path.join(f, n)).st_ino for f, _, names in os.walk(f"{root}/messages.parquet")
                for n in names if n.endswith(".parquet")}

    def intake(message_id):
        payload = (message_id, dt.datetime(2024, 6, 1), '{"status":"Active"}')
        spark.createDataFrame([payload], PAYLOADS).write.mode("overwrite").parquet(f"{root}/payloads.parquet")
        return sorted((r.message_id, r.status) for r in ingest_messages(spark, root, root).collect())

    assert intake(5) == [(5, "Active"), (6, None), (1_000_005, None), (1_000_006, None), (2_000_005, None)]
    before = files()
    assert intake(1_000_006) == [(5, "Active"), (6, None), (1_000_005, None), (1_000_006, "Active"), (2_000_005, None)]
    changed = {f for f in before.keys() | files().keys() if before.get(f) != files().get(f)}
    assert changed and all("id_range=1/" in f for f in changed)
    assert TableStore(spark, root, root).append("messages", spark.createDataFrame([(2_000_006, *[None] * 6)], MESSAGES)).count() == 6
