"""Random small bar tables (nulls, repeated keys, ties) checked against plain-Python brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerpulse.operators.bars import collapse_bars
from tickerpulse.operators.windows import with_forward_metrics, with_global_forward_metrics
from tickerpulse.schemas import PRICE_HISTORY

PRICES = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 0.5, 1.0, 2.0]))
BAR = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6), PRICES, PRICES,
                st.one_of(st.none(), st.sampled_from([0, 5, 10])))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_history(spark, bars):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), o, 1.0, 0.0, c, v, t, o, c, None, None, None)
            for t, d, o, c, v in bars]
    return spark.createDataFrame(rows, PRICE_HISTORY)


def preferred(rows):
    def key(r):
        return tuple((x is not None, x if x is not None else 0) for x in (r[5], r[1], r[2], r[3], r[4]))
    return max(rows, key=key)


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


@SETTINGS
@given(st.lists(BAR, min_size=1, max_size=25))
def test_collapse_keeps_the_preferred_bar(spark, bars):
    history = to_history(spark, bars)
    got = {(r.ticker, r.date): (r.volume, r.open, r.close) for r in collapse_bars(history).collect()}
    groups = {}
    for r in history.collect():
        groups.setdefault((r.ticker, r.date), []).append(tuple(r))
    want = {k: (preferred(v)[5], preferred(v)[1], preferred(v)[4]) for k, v in groups.items()}
    assert got == want


@SETTINGS
@given(st.lists(BAR, min_size=1, max_size=25), st.sampled_from([10, 12, 1000]))
def test_forward_frames_match_brute_force(spark, bars, bucket_rows):
    kept = collapse_bars(to_history(spark, bars))
    rows = sorted((r.date, r.ticker, r.ohlc, r.dollar_volume) for r in kept.collect())
    per = {(r.ticker, r.date): (r.one_wk_avg, r.two_wk_avg, r.two_wk_vol) for r in with_forward_metrics(kept).collect()}
    glob = {(r.ticker, r.date): (r.one_wk_avg, r.two_wk_avg, r.two_wk_vol)
            for r in with_global_forward_metrics(kept, bucket_rows).collect()}

    def frames(seq, i):
        return (mean([x[2] for x in seq[i + 1:i + 6]]), mean([x[2] for x in seq[i + 1:i + 11]]),
                mean([x[3] for x in seq[i:i + 11]]))

    def close(a, b):
        return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)
                   for x, y in zip(a, b))

    for i, r in enumerate(rows):
        assert close(glob[(r[1], r[0])], frames(rows, i))
        own = [x for x in rows if x[1] == r[1]]
        assert close(per[(r[1], r[0])], frames(own, own.index(r)))


VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-3, 3), st.sampled_from([0.5, -0.25, 1e-3]),
    st.sampled_from(["Active", "Deleted", "", "n/a", "0.75", " -1 ", "2024-02-29 12:00:00", "2023-02-29 12:00:00",
                     "2024-01-02", "Acme-Gold-ACME-1"]))
KEYS = ["status", "board_code", "message_date", "sentiment_polarity", "sentiment_subjectivity", "reply_count"]
PAYLOAD = st.tuples(st.dictionaries(st.sampled_from(KEYS), VALUES, max_size=6), st.integers(0, 3))


def expected_fields(text):
    import json
    import re

    try:
        obj = json.loads(text)
    except ValueError:
        return (False, None, None, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None, None)

    def string(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def number(k):
        v = obj.get(k)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        try:
            return float(v.strip()) if isinstance(v, str) else None
        except ValueError:
            return None

    d = string("message_date")
    when = None
    if d is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", d):
        try:
            when = dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            when = None
    return (True, sorted(obj), string("status"), string("board_code"), when, number("sentiment_polarity"),
            number("sentiment_subjectivity"))


@SETTINGS
@given(st.lists(PAYLOAD, min_size=1, max_size=20))
def test_payload_fields_match_python_json(spark, payloads):
    import json

    from tickerpulse.schemas import PAYLOADS
    from tickerpulse.sources.feeds import parse_message_feed

    # Payload texts are made up for the test; a cut of 1 to 3 characters leaves broken JSON.
    texts = [json.dumps(obj)[:-cut] if cut else json.dumps(obj) for obj, cut in payloads]
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)], PAYLOADS)
    got = {r.message_id: (r.parsed, r.keys, r.status, r.board_code, r.message_date, r.sentiment_polarity,
                          r.sentiment_subjectivity) for r in parse_message_feed(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_fields(t), t


SCORE = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 6.0]))


@SETTINGS
@given(st.lists(st.tuples(SCORE, SCORE, SCORE), min_size=1, max_size=20))
def test_ramps_match_the_formula(spark, rows):
    from tickerpulse.operators.labels import target_scores

    def ramp(f, p, k):
        if f is None or p is None:
            return None
        if f > k * p:
            return 1.0
        if f < p:
            return 0.0
        return None if p == 0 else (f - p) / ((k - 1) * p)

    df = spark.createDataFrame([("t", dt.date(2024, 1, 1) + dt.timedelta(days=i), p, one, two)
                                for i, (p, one, two) in enumerate(rows)],
                               "ticker string, date date, ohlc double, one_wk_avg double, two_wk_avg double")
    got = {r.date: (r.one_wk_ramp, r.two_wk_ramp, r.target) for r in target_scores(df).collect()}
    for i, (p, one, two) in enumerate(rows):
        a, b = ramp(one, p, 5), ramp(two, p, 3)
        assert got[dt.date(2024, 1, 1) + dt.timedelta(days=i)] == (a, b, None if a is None or b is None else a + b / 2)


@SETTINGS
@given(st.lists(st.text(alphabet="ab-Z9é", min_size=1, max_size=4), min_size=1, max_size=40, unique=True),
       st.integers(1, 5))
def test_sorted_position_is_repeatable(spark, codes, partitions):
    from pyspark.sql import functions as F

    from tickerpulse.operators.windows import with_sorted_position

    df = spark.createDataFrame([(c,) for c in codes], "board_code string")
    first = {r.board_code: r.pos for r in with_sorted_position(df, [F.col("board_code")], "pos", partitions).collect()}
    again = {r.board_code: r.pos for r in with_sorted_position(df.repartition(3), [F.col("board_code")], "pos").collect()}
    in_order = sorted(codes, key=lambda c: c.encode("utf-8"))
    assert first == again == {c: i + 1 for i, c in enumerate(in_order)}
