"""Replaying missed intake days: hand-worked values, a stop midway, and a second replay."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import assert_same_rows, spark_rows
from tickerpulse.jobs.intake import replay_missed_intake
from tickerpulse.schemas import MESSAGES, PAYLOADS, SYMBOLS
from tickerpulse.sources import TableStore


def day(n, hour=0):
    return dt.datetime(2024, 6, n, hour)


@pytest.fixture
def outage(spark):
    """Made-up tables: three pending ids, one of which never gets a status, and payloads of three days."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = (1, "Active", "Old-O-1", day(1), 0.5, 0.5, day(2))
    empty = [(i, None, None, None, None, None, None) for i in (2, 3, 4)]
    spark.createDataFrame([old, *empty, empty[0]], MESSAGES).write.parquet(f"{root}/messages.parquet")
    spark.createDataFrame([(7, "O", "Old", "Old-O-1", "1", "active", None, None, True, day(1), None)], SYMBOLS).write.parquet(f"{root}/symbols.parquet")
    payloads = [(2, day(28, 9), '{"status":"Active","board_code":"New-N-2"}'), (2, day(30), '{"status":"Deleted"}'),
                (3, day(28), '{"board_code":"Mid-M-3"}'), (3, day(29), '{"board_code":"New-N-2"}'), (1, day(29), '{"status":"Deleted"}')]
    spark.createDataFrame(payloads, PAYLOADS).write.parquet(f"{root}/payloads.parquet")
    return root


WANT = [(1, "Active", "Old-O-1", day(1), 0.5, 0.5, day(2)), (2, "Active", "New-N-2", None, None, None, day(29)),
        (3, None, "New-N-2", None, None, None, day(30)), (4, None, None, None, None, None, None)]


def test_each_day_stamps_its_own_time(spark, outage, target_root):
    assert_same_rows(spark_rows(replay_missed_intake(spark, outage, target_root)), WANT)
    boards = {r.board_code: (r.symbol_id, r.created_date) for r in TableStore(spark, target_root).read("symbols").collect()}
    assert boards == {"Old-O-1": (7, day(1)), "Mid-M-3": (8, day(29)), "New-N-2": (9, day(29))}


def test_replay_goes_on_after_a_stop(spark, outage, monkeypatch):
    publish, runs = TableStore.publish, []

    def stops_in_second_run(store, name, *args):
        runs.append(name)
        if len(runs) == 2:
            raise OSError("made up for the test")
        return publish(store, name, *args)

    monkeypatch.setattr(TableStore, "publish", stops_in_second_run)
    with pytest.raises(OSError):
        replay_missed_intake(spark, outage, outage)
    assert TableStore(spark, outage).read("messages").where("status = 'Active'").count() == 2
    for _ in range(2):  # going on, and then once more
        assert_same_rows(spark_rows(replay_missed_intake(spark, outage, outage)), WANT)
        assert TableStore(spark, outage).read("symbols").count() == 3
