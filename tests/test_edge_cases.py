"""Hand-worked cases for the operators, on small rows built here (including odd ones)."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F
from tickerpulse.operators import activity, bars, boards, labels, messages, metrics, text, windows
from tickerpulse.plans import features, prices
from tickerpulse.schemas import (MESSAGES, PARAMETERS, PAYLOADS, PRICE_FEED, PRICE_HISTORY, PROBES, SYMBOLS,
                                 _schema)

D = dt.date
T = dt.datetime


def history(spark, rows):
    """rows: (ticker, date, ohlc, dollar_volume[, one_wk_avg, two_wk_avg, two_wk_vol])."""
    full = []
    for r in rows:
        t, d, o, dv = r[:4]
        m = list(r[4:]) + [None] * (3 - len(r[4:]))
        full.append((d, o, o, o, o, 10, t, o, dv, *m))
    return spark.createDataFrame(full, PRICE_HISTORY)


def test_bar_metrics(spark):
    feed = spark.createDataFrame([(D(2024, 1, 2), 1.0, 4.0, 1.0, 2.0, 1000, "a", T(2024, 1, 3)),
                                  (D(2024, 1, 3), float("nan"), 4.0, 1.0, 2.0, 1000, "a", T(2024, 1, 4)),
                                  (D(2024, 1, 4), 1.0, 4.0, 1.0, 2.0, None, "a", T(2024, 1, 5))], PRICE_FEED)
    got = [(r.ohlc, r.dollar_volume) for r in bars.derive_bar_metrics(feed).orderBy("date").collect()]
    assert got == [(2.0, 2000.0), (None, None), (2.0, None)]


def test_forward_metrics_per_ticker(spark):
    h = history(spark, [("a", D(2024, 1, 1) + dt.timedelta(days=i), float(i + 1), 100.0 * (i + 1)) for i in range(12)])
    got = windows.with_forward_metrics(h).orderBy("date").collect()
    assert (got[0].one_wk_avg, got[0].two_wk_avg, got[0].two_wk_vol) == (4.0, 6.5, 600.0)
    assert (got[10].one_wk_avg, got[10].two_wk_avg, got[10].two_wk_vol) == (12.0, 12.0, 1150.0)
    assert (got[11].one_wk_avg, got[11].two_wk_avg, got[11].two_wk_vol) == (None, None, 1200.0)


@pytest.mark.parametrize("bucket_rows", [10, 11, 1000])
def test_global_frames_and_positions(spark, bucket_rows):
    h = history(spark, [("a", D(2024, 1, 1), 1.0, 1.0), ("a", D(2024, 1, 2), 2.0, 2.0),
                        ("b", D(2024, 1, 1), 10.0, 10.0), ("b", D(2024, 1, 2), 20.0, 20.0)])
    got = {(r.ticker, r.date): r for r in windows.with_global_forward_metrics(h, bucket_rows).collect()}
    assert got[("a", D(2024, 1, 1))].one_wk_avg == pytest.approx(32 / 3)
    assert got[("a", D(2024, 1, 2))].one_wk_avg == 20.0
    assert got[("b", D(2024, 1, 2))].one_wk_avg is None
    per = windows.with_forward_metrics(h).collect()
    assert {(r.ticker, r.date): r.one_wk_avg for r in per}[("a", D(2024, 1, 1))] == 2.0


def test_global_frames_across_buckets_equal_one_sequence(spark):
    rows = [(f"t{k}", D(2024, 1, 1) + dt.timedelta(days=d), float(k * 7 + d), float(d)) for d in range(9) for k in range(5)]
    h = history(spark, rows)
    small = {(r.ticker, r.date): (r.one_wk_avg, r.two_wk_avg, r.two_wk_vol)
             for r in windows.with_global_forward_metrics(h, 10).collect()}
    whole = {(r.ticker, r.date): (r.one_wk_avg, r.two_wk_avg, r.two_wk_vol)
             for r in windows.with_global_forward_metrics(h, 1000).collect()}
    assert small.keys() == whole.keys()
    for k in small:
        assert small[k] == pytest.approx(whole[k], nan_ok=True) if small[k][0] is not None else small[k] == whole[k]
    ids = windows.with_global_position(h.select("ticker", "date"), "idx").orderBy("idx").collect()
    assert [r.idx for r in ids] == list(range(1, 46))
    assert [(r.date, r.ticker) for r in ids] == sorted((r.date, r.ticker) for r in ids)


def test_eligibility_age_and_thresholds(spark):
    first = D(2021, 1, 1)
    h = history(spark, [("a", first, 1.0, 1.0), ("a", D(2021, 3, 2), 1.0, 1.0, 2.0, 2.0, 600.0),
                        ("a", D(2021, 3, 3), 1.0, 1.0, 2.0, 2.0, 600.0),
                        ("a", D(2021, 3, 4), 0.0, 1.0, 2.0, 2.0, 600.0),
                        ("a", D(2021, 3, 5), 1.0, 1.0, 2.0, 0.00015, 600.0),
                        ("a", D(2021, 3, 8), 1.0, 1.0, 2.0, 2.0, 500.0),
                        ("a", D(2021, 3, 9), 1.0, 1.0, 2.0, None, 600.0)])
    got = [r.date for r in labels.eligible_days(h, h).collect()]
    assert got == [D(2021, 3, 3)]


def test_daily_mean_count_and_rank(spark):
    symbols = spark.createDataFrame([(1, None, None, "A-1", None, None, "usotc", "a", True, None, None),
                                     (2, None, None, "B-2", None, None, "usotc", "b", True, None, None),
                                     (3, None, None, "C-3", None, None, "usotc", "c", True, None, None),
                                     (4, None, None, "A-4", None, None, "usotc", "a", True, None, None)], SYMBOLS)
    day = T(2024, 1, 5, 12)
    msgs = ([(1, "Active", "A-1", day, 0.5, None, None), (2, "Deleted", "A-4", day, None, None, None),
             (3, "Active", "A-1", day, -0.25, None, None), (3, "Active", "A-1", day, -0.25, None, None)]
            + [(10 + i, "Active", "B-2", day, 0.0, 0.0, None) for i in range(3)]
            + [(20 + i, "Active", "C-3", day, 0.0, 0.0, None) for i in range(2)])
    m = spark.createDataFrame(msgs, MESSAGES)
    got = {r.ticker: r for r in activity.daily_sentiment(m, symbols).collect()}
    assert got["a"].posts == 3 and got["a"].sentiment_polarity == pytest.approx(0.125)
    assert got["a"].sentiment_subjectivity is None
    assert (got["a"].daily_ranking, got["b"].daily_ranking, got["c"].daily_ranking) == (1, 1, 3)


def test_board_view_quiet_days_and_dropped_activity(spark):
    symbols = spark.createDataFrame([(1, None, None, "A-1", None, None, "usotc", "a", True, None, None)], SYMBOLS)
    m = spark.createDataFrame([(1, "Active", "A-1", T(2024, 1, 6, 1), 0.5, 0.5, None)], MESSAGES)
    h = history(spark, [("a", D(2024, 1, 5), 1.0, 1.0)])
    got = features.board_view(m, symbols, h).collect()
    assert len(got) == 1
    assert (got[0].posts, got[0].sentiment_polarity, got[0].daily_ranking) == (0, 0.0, None)


def test_fresh_bars_and_distinct(spark):
    feed = spark.createDataFrame([(D(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 1, 9)) for d in range(1, 6)]
                                 + [(D(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, "n", T(2024, 1, 9)) for d in range(1, 6)],
                                 PRICE_FEED)
    h = history(spark, [("a", D(2024, 1, 2), 1.0, 1.0)])
    got = sorted((r.ticker, r.date.day) for r in bars.fresh_bars(feed, h, F.lit(D(2024, 1, 5))).collect())
    assert got == [("a", 3), ("a", 4)] + [("n", d) for d in range(1, 6)]
    dup = spark.createDataFrame([(D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 1, 9)),
                                 (D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "a", T(2024, 1, 10)),
                                 (D(2024, 1, 1), 1.0, 1.0, 1.0, 2.0, 1, "a", T(2024, 1, 11))], PRICE_FEED)
    assert bars.distinct_bars(dup).count() == 2
    resolved = bars.resolve_bar_conflicts(dup).collect()
    assert len(resolved) == 1 and resolved[0].close == 2.0


def test_bar_preference_nulls_rank_last(spark):
    feed = spark.createDataFrame([(D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, None, "a", T(2024, 1, 9)),
                                  (D(2024, 1, 1), 0.5, 1.0, 1.0, 1.0, 3, "a", T(2024, 1, 9)),
                                  (D(2024, 1, 1), None, 1.0, 1.0, 1.0, 3, "a", T(2024, 1, 9))], PRICE_FEED)
    kept = bars.resolve_bar_conflicts(feed).collect()[0]
    assert (kept.volume, kept.open) == (3, 0.5)


def test_cutoff_and_scope(spark):
    h = history(spark, [("a", D(2021, 3, 1), 1.0, 1.0, 1.0), ("a", D(2021, 3, 15), 1.0, 1.0, None),
                        ("a", D(2021, 3, 4), 1.0, 1.0, 1.0), ("n", D(2020, 1, 1), 1.0, 1.0, None)])
    assert metrics.recompute_cutoff(h).collect()[0].cutoff == D(2021, 3, 3)
    scope = sorted((r.ticker, r.date) for r in metrics.metric_scope(h).collect())
    assert scope == [("a", D(2021, 3, 4)), ("a", D(2021, 3, 15)), ("n", D(2020, 1, 1))]
    none = history(spark, [("n", D(2020, 1, 1), 1.0, 1.0, None)])
    assert metrics.recompute_cutoff(none).collect()[0].cutoff is None


def test_apply_metrics_null_overwrites(spark):
    h = history(spark, [("a", D(2021, 3, 1), 1.0, 1.0, 3.0, 3.0, 3.0), ("a", D(2021, 3, 20), 1.0, 1.0, None)])
    got = {r.date: r for r in metrics.apply_metrics(h).collect()}
    assert got[D(2021, 3, 1)].one_wk_avg == 3.0
    assert got[D(2021, 3, 20)].one_wk_avg is None and got[D(2021, 3, 20)].two_wk_vol == 1.0


@pytest.mark.parametrize("top,frontier,want", [(100, 103, [101, 102, 103]), (100, 100, []), (100, 90, []),
                                               (100, 50000, list(range(101, 10101)))])
def test_next_message_ids(spark, top, frontier, want):
    m = spark.createDataFrame([(top, "Active", None, None, None, None, None)], MESSAGES)
    got = [r.message_id for r in messages.next_message_ids(m, F.lit(frontier)).orderBy("message_id").collect()]
    assert got == want


def test_next_message_ids_on_empty_log(spark):
    m = spark.createDataFrame([], MESSAGES)
    assert [r.message_id for r in messages.next_message_ids(m, F.lit(3)).collect()] == [1, 2, 3]


def test_advance_frontier(spark):
    probes = spark.createDataFrame([(50, "Active", T(2024, 1, 1)), (150, "Active", T(2024, 1, 1)),
                                    (1500, "Active", T(2024, 1, 1)), (2000, "Active", T(2024, 1, 1)),
                                    (15000, "active", T(2024, 1, 1)), (16000, None, T(2024, 1, 1))], PROBES)
    assert messages.advance_frontier(probes, F.lit(0)).collect()[0].frontier == 1500
    assert messages.advance_frontier(probes.where("message_id < 100"), F.lit(0)).collect()[0].frontier == 0


def test_register_boards_once(spark):
    symbols = spark.createDataFrame([(5, None, None, "Known-K-1", None, "active", None, None, True, None, None)], SYMBOLS)
    # Payload texts below are made up for the test.
    payloads = spark.createDataFrame([(1, T(2024, 1, 1), '{"board_code": "Lounge"}'),
                                      (2, T(2024, 1, 1), '{"board_code": ""}'),
                                      (3, T(2024, 1, 1), '{"board_code": "Known-K-1"}'),
                                      (4, T(2024, 1, 1), '{"board_code": "Zed-Z-9"}'),
                                      (5, T(2024, 1, 1), '{"board_code": "Zed-Z-9"}'),
                                      (6, T(2024, 1, 1), '{"board_code": "Cut')], PAYLOADS)
    unknown = {r.board_code: r.payload_count for r in boards.unknown_boards(payloads, symbols).collect()}
    assert unknown == {"Lounge": 1, "Zed-Z-9": 2}
    new = boards.register_boards(symbols, boards.unknown_boards(payloads, symbols), T(2024, 7, 1))
    got = {r.board_code: r for r in new.collect()}
    assert got["Lounge"].symbol_id == 6 and got["Lounge"].name is None and got["Lounge"].status == "active"
    assert got["Zed-Z-9"].symbol_id == 7 and got["Zed-Z-9"].symbol == "Z"
    again = boards.register_boards(new, boards.unknown_boards(payloads, new), T(2024, 7, 1))
    assert again.count() == new.count() == 3


def test_payload_patch_only_present_fields(spark):
    m = spark.createDataFrame([(1, None, "A-1", T(2024, 1, 1), 0.5, 0.5, None),
                               (2, "Active", "A-1", T(2024, 1, 1), 0.5, 0.5, None)], MESSAGES)
    # Payload texts below are made up for the test.
    p = spark.createDataFrame([(1, T(2024, 2, 1), '{"status": "Active"}'),
                               (1, T(2024, 1, 1), '{"status": "Deleted", "board_code": "Z-1"}'),
                               (2, T(2024, 2, 1), '{"sentiment_polarity": null, "sentiment_subjectivity": "n/a"}'),
                               (3, T(2024, 2, 1), '{"status": "Active"}'),
                               (2, T(2024, 3, 1), '{}')], PAYLOADS)
    got = {r.message_id: r for r in messages.patch_messages(m, p, T(2024, 7, 1)).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].status, got[1].board_code, got[1].sentiment_polarity, got[1].updated_date) == (
        "Active", "A-1", 0.5, T(2024, 7, 1))
    assert (got[2].sentiment_polarity, got[2].sentiment_subjectivity, got[2].status) == (None, None, "Active")
    pending_only = {r.message_id: r for r in messages.patch_messages(m, p, T(2024, 7, 1), pending_only=True).collect()}
    assert pending_only[2].sentiment_polarity == 0.5 and pending_only[2].updated_date is None


def test_payload_value_types(spark):
    from tickerpulse.sources.feeds import parse_message_feed

    # Payload texts below are made up for the test.
    texts = ['{"status": 5, "board_code": "B", "message_date": "2024-01-02 03:04:05", "sentiment_polarity": "0.5"}',
             '{"message_date": "2024-01-02", "sentiment_polarity": 1e-3, "sentiment_subjectivity": true}',
             '{"a": 1} trailing', '[1, 2]', '{}']
    df = spark.createDataFrame([(i, T(2024, 1, 1), t) for i, t in enumerate(texts)], PAYLOADS)
    got = {r.message_id: r for r in parse_message_feed(df).collect()}
    assert (got[0].status, got[0].board_code, got[0].message_date, got[0].sentiment_polarity) == (
        None, "B", T(2024, 1, 2, 3, 4, 5), 0.5)
    assert (got[1].message_date, got[1].sentiment_polarity, got[1].sentiment_subjectivity) == (None, 0.001, None)
    assert got[2].parsed is False and got[3].parsed is False and got[3].keys is None
    assert got[4].parsed is True and got[4].keys == []
    assert got[0].keys == sorted(["status", "board_code", "message_date", "sentiment_polarity"])


def test_score_sentiment_tokens(spark):
    lexicon = spark.createDataFrame([("moon", 1.0, 0.5), ("génial", 0.5, 1.0), ("dump", -1.0, 0.0)],
                                    "word string, polarity double, subjectivity double")
    texts = spark.createDataFrame([(1, "MOON!!🚀moon dump's"), (2, "GÉNIAL"), (3, ""), (4, None), (5, "mooner 42")],
                                  "message_id bigint, text string")
    got = {r.message_id: (r.polarity, r.subjectivity) for r in text.score_sentiment(texts, lexicon).collect()}
    assert got[1] == (pytest.approx(1 / 3), pytest.approx(1 / 3))
    assert got[2] == (0.5, 1.0) and got[3] == (0.0, 0.0) and got[4] == (0.0, 0.0) and got[5] == (0.0, 0.0)


def test_flag_failures_and_universe(spark):
    symbols = spark.createDataFrame([(1, None, None, "A-1", None, None, "usotc", "a", True, None, None),
                                     (2, None, None, "A-2", None, None, "usotc", "a", None, None, None),
                                     (3, None, None, "N-3", None, None, "usotc", None, True, None, None),
                                     (9, None, None, "B-9", None, None, "usotc", "b", True, None, None)], SYMBOLS)
    failures = spark.createDataFrame([("a", T(2024, 1, 1)), ("a", T(2024, 1, 2)), ("zz", T(2024, 1, 2))],
                                     "ticker string, failed_at timestamp_ntz")
    flagged = {r.symbol_id: r.price_data_available for r in boards.flag_price_failures(symbols, failures).collect()}
    assert flagged == {1: False, 2: False, 3: True, 9: True}
    shards = {r.ticker: (r.symbol_id, r.shard) for r in boards.shard_universe(symbols).collect()}
    assert shards == {"a": (1, 1), None: (3, 3), "b": (9, 1)}


def test_update_price_history_replay_changes_nothing(spark):
    h = history(spark, [("a", D(2024, 6, 27), 1.0, 10.0)])
    symbols = spark.createDataFrame([(1, None, None, "A-1", None, None, "usotc", "a", True, None, None),
                                     (2, None, None, "N-2", None, None, "usotc", "n", True, None, None)], SYMBOLS)
    feed = spark.createDataFrame([(D(2024, 6, 28), 2.0, 2.0, 2.0, 2.0, 5, "a", T(2024, 7, 1)),
                                  (D(2024, 7, 1), 2.0, 2.0, 2.0, 2.0, 5, "a", T(2024, 7, 1)),
                                  (D(2024, 7, 1), 3.0, 3.0, 3.0, 3.0, 5, "n", T(2024, 7, 1))], PRICE_FEED)
    failures = spark.createDataFrame([], "ticker string, failed_at timestamp_ntz")
    params = spark.createDataFrame([("price_as_of", None, D(2024, 7, 1))], PARAMETERS)
    once, _ = prices.update_price_history(h, feed, symbols, failures, params)
    once_rows = sorted((r.ticker, r.date, r.ohlc, r.one_wk_avg) for r in once.collect())
    assert once_rows == [("a", D(2024, 6, 27), 1.0, 2.0), ("a", D(2024, 6, 28), 2.0, None), ("n", D(2024, 7, 1), 3.0, None)]
    twice, _ = prices.update_price_history(spark.createDataFrame(once.collect(), PRICE_HISTORY), feed, symbols,
                                           failures, params)
    assert sorted((r.ticker, r.date, r.ohlc, r.one_wk_avg) for r in twice.collect()) == once_rows


def test_split_flags_repeatable_and_nested(spark):
    from tickerpulse.operators.splits import with_nested_sample, with_split_flags
    from tickerpulse.functions.sampling import key_hash

    one = spark.createDataFrame([("t1", D(1998, 1, 5))], "ticker string, date date")
    assert one.select(key_hash(42, "a", F.col("ticker"), F.col("date"))).collect()[0][0] == 2711240535
    keys = spark.range(2000).select(F.concat(F.lit("t"), (F.col("id") % 37).cast("string")).alias("ticker"),
                                    F.date_add(F.lit(D(2020, 1, 1)), (F.col("id") / 37).cast("int")).alias("date"))
    a = {(r.ticker, r.date): (r.in_outer, r.in_inner) for r in with_nested_sample(keys.repartition(7)).collect()}
    b = {(r.ticker, r.date): (r.in_outer, r.in_inner) for r in with_nested_sample(keys.coalesce(1)).collect()}
    assert a == b and all(o or not i for o, i in a.values())
    flags = with_split_flags(keys, strict_test=True).collect()
    assert all(r.working_validation + r.model_development_train + r.model_development_test == 1 for r in flags)
    loose = with_split_flags(keys).collect()
    assert all(r.model_development_test for r in loose if r.working_validation)


def test_unresolved_queue_order(spark):
    rows = [(1, None, None, "b", None, None, None, None, None, T(2024, 1, 1), None),
            (2, None, None, "a", None, None, None, None, None, T(2024, 1, 1), None),
            (3, None, None, "c", None, None, None, None, None, None, None),
            (4, None, None, "d", None, None, None, None, None, T(2024, 3, 1), None),
            (5, None, None, "e", None, None, None, "x", None, T(2025, 3, 1), None)]
    got = [r.board_code for r in boards.unresolved_symbols(spark.createDataFrame(rows, SYMBOLS)).orderBy("position").collect()]
    assert got == ["c", "d", "a", "b"]


def test_backfill_keeps_supplied_scores(spark):
    m = spark.createDataFrame([(1, "Active", None, None, None, 0.9, None), (2, "Deleted", None, None, None, None, None),
                               (3, "Active", None, None, 0.1, 0.2, None)], MESSAGES)
    t = spark.createDataFrame([(1, "moon"), (2, "moon"), (3, "moon")], "message_id bigint, text string")
    lex = spark.createDataFrame([("moon", 1.0, 0.5)], "word string, polarity double, subjectivity double")
    got = {r.message_id: (r.sentiment_polarity, r.sentiment_subjectivity) for r in text.backfill_sentiment(m, t, lex).collect()}
    assert got == {1: (1.0, 0.9), 2: (None, None), 3: (0.1, 0.2)}


def test_schema_helper():
    assert _schema("a bigint, b string").fieldNames() == ["a", "b"]


def test_scale_conf_sizes_partitions():
    from tickerpulse.session import scale_conf

    conf = scale_conf(100 * 1024 ** 4)
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (128 * 1024 ** 2))
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "8"


def test_split_membership_and_attach_target(spark):
    from tickerpulse.operators.splits import split_membership

    rows = spark.createDataFrame([("a", D(2024, 1, 1)), ("a", D(2024, 1, 2)), ("b", D(2024, 1, 1))], "ticker string, date date")
    outer = rows.where("ticker = 'a'")
    inner = rows.where("date = DATE'2024-01-01' AND ticker = 'a'")
    got = {(r.ticker, r.date.day): (r.in_outer, r.in_inner) for r in split_membership(rows, outer, inner).collect()}
    assert got == {("a", 1): (True, True), ("a", 2): (True, False), ("b", 1): (False, False)}
    targets = spark.createDataFrame([("a", D(2024, 1, 1), 0.5)], "ticker string, date date, target double")
    got = {(r.ticker, r.date.day): r.target for r in features.attach_target(rows, targets).collect()}
    assert got == {("a", 1): 0.5, ("a", 2): None, ("b", 1): None}


def test_calendar_day(spark):
    from tickerpulse.functions.dates import calendar_day

    df = spark.createDataFrame([(T(2021, 1, 1, 23, 59),)], "ts timestamp_ntz")
    assert df.select(calendar_day(F.col("ts")), calendar_day(F.col("ts"), 60), calendar_day(F.col("ts"), -12)).first() \
        == (D(2021, 1, 1), D(2021, 3, 2), D(2020, 12, 20))


def test_sorted_position_is_exact_across_partitions(spark):
    from tickerpulse.operators.windows import with_sorted_position

    codes = spark.range(5000).select(F.concat(F.lit("S"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 5, "0"))
                                     .alias("board_code"))
    got = with_sorted_position(codes, [F.col("board_code")], "pos", partitions=7).collect()
    by_code = sorted(got, key=lambda r: r.board_code)
    assert [r.pos for r in by_code] == list(range(1, 5001))
    empty = with_sorted_position(codes.where(F.lit(False)), [F.col("board_code")], "pos")
    assert empty.count() == 0


def test_decomposed_accents_match(spark):
    lexicon = spark.createDataFrame([("génial", 0.5, 1.0)], "word string, polarity double, subjectivity double")
    texts = spark.createDataFrame([(1, "Génial!"), (2, "génial"), (3, None)], "message_id bigint, text string")
    got = {r.message_id: (r.polarity, r.subjectivity) for r in text.score_sentiment(texts, lexicon).collect()}
    assert got == {1: (0.5, 1.0), 2: (0.5, 1.0), 3: (0.0, 0.0)}


def test_scoring_never_shuffles_texts(spark):
    texts = spark.createDataFrame([(1, "good good bad"), (1, "good good bad"), (2, "\u1100\u1161"), (3, None)],
                                  "message_id long, text string")
    lexicon = spark.createDataFrame([("good", 1.0, 0.5), ("bad", -0.5, 0.5), ("\uac00", 1.0, 1.0)],
                                    "word string, polarity double, subjectivity double")
    scored = text.score_sentiment(texts, lexicon)
    assert {r.message_id: r.polarity for r in scored.collect()} == {1: 0.5, 2: 1.0, 3: 0.0}
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        scored.explain("formatted")
    exchanges = re.findall(r"\) Exchange\n(?:Output|Input)[^\n]*", plan.getvalue())
    assert exchanges and not any("text#" in e for e in exchanges)


def test_daily_rank_matches_a_count_of_busier_tickers(spark):
    rows = [(f"t{i}", D(2024, 1, 1 + i % 3), 1 + i * 7 % 5) for i in range(60)]
    ranked = activity.with_daily_rank(spark.createDataFrame(rows, "ticker string, date date, posts long")).collect()
    assert len(ranked) == 60
    for r in ranked:
        assert r.daily_ranking == 1 + sum(d == r.date and n > r.posts for _, d, n in rows)
