"""Board shares and hourly activity on a few made-up messages, worked out by hand."""

import datetime as dt

from tickerpulse.operators.activity import activity_by_hour, board_activity_share

SYMBOLS = [("Aa-A-1", "usotc", "a"), ("Ab-A-2", "usotc", "a"), ("Ac-A-3", "usotc", "a"), ("B-B-4", "nasdaq", "b")]


def tables(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [(i, "Aa-A-1", at(2, 9), 0.5, None) for i in range(6)] + [(i, "Ab-A-2", at(2, 10), None, None) for i in (10, 11)]
    rows += [(20, "B-B-4", at(2, 9), 1.0, 1.0), (21, None, at(2, 9), 1.0, 1.0), (22, "Aa-A-1", at(6, 9), 1.0, 0.5)]
    messages = spark.createDataFrame(rows + rows[:3], "message_id long, board_code string, message_date timestamp_ntz, "
                                                      "sentiment_polarity double, sentiment_subjectivity double")
    return messages, spark.createDataFrame(SYMBOLS, "board_code string, exchange string, ticker string")


def test_board_activity_share(spark):
    got = {(r.board_code, r.date.day): (r.posts, r.ticker_posts, r.share, r.ticker_boards)
           for r in board_activity_share(*tables(spark)).collect()}
    assert got == {("Aa-A-1", 2): (6, 8, 0.75, 3), ("Ab-A-2", 2): (2, 8, 0.25, 3), ("Aa-A-1", 6): (1, 1, 1.0, 3)}


def test_activity_by_hour(spark):
    day = lambda d: dt.date(2024, 1, d)
    # The bar of the 3rd has no price, so the move from the 2nd leads to the 4th; nothing follows the 4th.
    bars = spark.createDataFrame([("a", day(1), 2.0), ("a", day(3), 0.0), ("a", day(4), 3.0)], "ticker string, date date, ohlc double")
    got = {r.hour: tuple(r)[2:] for r in activity_by_hour(*tables(spark), bars).collect()}
    assert got == {9: (7, 4.0 / 7, 0.5, 6, 0.5), 10: (2, None, None, 2, 0.5)}
