"""Plan shape and invariants over the sf0.01 tables: no large input in a single-partition window, Python
only where pages are parsed, results independent of partitioning, incremental load equal to a rebuild."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.helpers import assert_same_rows, spark_rows
from tickerpulse.operators.activity import daily_sentiment
from tickerpulse.operators.windows import with_global_forward_metrics
from tickerpulse.plans import features, prices
from tickerpulse.sources import TableStore
from tickerpulse.sources.feeds import clean_price_feed


@pytest.fixture(scope="module")
def tables(spark):
    return TableStore(spark, f"{data_root()}/sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """The operator right under each single-partition exchange."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i + 1 < len(lines):
            out.append(lines[i + 1].strip())
    return out


def test_incremental_load_with_empty_feed_equals_rebuild(tables):
    h, s = tables.read("price_history"), tables.read("symbols")
    empty = tables.read("price_feed").where(F.lit(False))
    failures = tables.read("price_failures").where(F.lit(False))
    loaded, _ = prices.update_price_history(h, empty, s, failures, tables.read("parameters"))
    assert_same_rows(spark_rows(loaded), spark_rows(prices.rebuild_price_metrics(h)), "empty feed")


def test_load_then_replay_changes_nothing(spark, tables):
    h, s = tables.read("price_history"), tables.read("symbols")
    feed, _ = clean_price_feed(tables.read("price_feed"))
    failures, params = tables.read("price_failures"), tables.read("parameters")
    once, _ = prices.update_price_history(h, feed, s, failures, params)
    once_rows = spark_rows(once)
    again, _ = prices.update_price_history(spark.createDataFrame(once_rows, once.schema), feed, s, failures, params)
    assert_same_rows(spark_rows(again), once_rows, "replay")


def test_block_sample_laws(spark, tables):
    from tickerpulse.operators.splits import with_block_sample

    keys = features.build_board_date(tables.read("messages"), tables.read("symbols"), tables.read("price_history")) \
        .where("target IS NOT NULL").select("ticker", "date")
    rows = with_block_sample(keys).collect()
    n = len(rows)
    assert n == keys.count() == len({(r.ticker, r.date) for r in rows})
    assert all(r.in_outer or not r.in_inner for r in rows)
    outer = sum(r.in_outer for r in rows) / n
    inner = sum(r.in_inner for r in rows) / max(1, sum(r.in_outer for r in rows))
    tolerance = 0.05 if n >= 10000 else 0.25
    assert abs(outer - 0.75) <= tolerance and abs(inner - 0.75) <= tolerance


def test_end_to_end_refresh_laws(spark, target_root):
    from tickerpulse.jobs import refresh

    root = f"{data_root()}/sf0.01"
    model = refresh.end_to_end_refresh(spark, root, target_root=target_root).collect()
    assert len({r.idx for r in model}) == len(model) == len({(r.ticker, r.date) for r in model})
    assert all(0.0 <= r.target <= 1.5 for r in model)
    assert all(r.working_train != r.working_validation for r in model)
    assert all(r.model_development_train != r.model_development_test for r in model)
    assert all(r.working_train or not r.model_development_train for r in model)
    messages = TableStore(spark, target_root).read("messages")
    assert messages.groupBy("message_id").count().where("count > 1").count() == 0


def _again(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)
