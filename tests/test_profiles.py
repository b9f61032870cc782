"""Intake coverage, label profiles and promotion campaigns, on small rows built here."""

import datetime as dt

import pytest

from tickerpulse.operators.coverage import intake_coverage
from tickerpulse.operators.events import jump_profile, promotion_campaigns
from tickerpulse.operators.windows import with_rows_below
from tickerpulse.schemas import MESSAGES

D, T = dt.date, dt.datetime


def log(spark, rows):
    """rows: (message_id, status, message_date, updated_date)."""
    return spark.createDataFrame([(i, status, None, posted, None, None, updated) for i, status, posted, updated in rows], MESSAGES)


def test_placeholders_count_for_the_latest_day_before_them(spark):
    # The second half lies in another range of ids.
    far = 5_000_000
    rows = [(0, None, None, None), (1, "Active", T(2024, 5, 3, 10), T(2024, 5, 3, 11, 30)), (2, "Active", T(2024, 5, 1), T(2024, 5, 3)),
            (3, None, None, None), (4, None, None, None), (far, None, None, None),
            (far + 1, "Deleted", T(2024, 5, 3, 10), T(2024, 5, 3, 9)), (far + 2, "Active", T(2024, 5, 4), None)]
    got = {r.date: tuple(r)[1:] for r in intake_coverage(log(spark, rows + rows[3:5])).collect()}
    assert got == {D(2024, 5, 1): (1, 0, 1.0, 48.0), D(2024, 5, 3): (5, 3, 0.4, 0.25), D(2024, 5, 4): (1, 0, 1.0, None)}
    assert intake_coverage(log(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [1, 3, 100])
def test_rows_below_do_not_depend_on_buckets(spark, bucket_rows):
    counts = spark.createDataFrame([("a", 1, 5), ("a", 2, 1), ("a", 9, 4), ("b", 0, 2), ("c", 1, 1), ("c", 3, 7)], "g string, v int, rows long")
    got = {(r.g, r.v): (r.below, r.total) for r in with_rows_below(counts, "g", "v", bucket_rows).collect()}
    assert got == {("a", 1): (0, 10), ("a", 2): (5, 10), ("a", 9): (6, 10), ("b", 0): (0, 2), ("c", 1): (0, 8), ("c", 3): (1, 8)}


def test_equal_values_share_a_band(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(x, 1.0 if x == 7.0 else 0.5) for x in [1.0, 1.0, 1.0, 7.0, None, nan]], "x double, target double")
    got = {r.band: tuple(r)[2:] for r in jump_profile(rows, ["x"]).collect()}
    assert got == {0: (2, None, None, 0.5), 1: (3, 1.0, 1.0, 0.5), 8: (1, 7.0, 7.0, 1.0)}


def test_campaigns_ignore_all_but_letters(spark):
    # Made-up promotions.
    pitch = "Huge news is coming for this tiny company so buy now"
    texts = spark.createDataFrame([(1, pitch), (1, pitch), (2, f"  {pitch.upper()}!!! 100% "), (3, pitch.replace(" ", " 🚀 ")), (4, pitch),
                                   (5, "too short to count"), (6, "too short to count"), (7, f"{pitch} again"), (8, None), (9, "")], "message_id long, text string")
    posts = spark.createDataFrame([(1, "a", T(2024, 1, 1, 9)), (2, "a", T(2024, 1, 1, 8)), (3, "b", T(2024, 1, 2)), (4, None, T(2024, 1, 3)),
                                   (5, "a", T(2024, 1, 1)), (6, "a", T(2024, 1, 1)), (7, "a", T(2024, 1, 1))],
                                  "message_id long, ticker string, message_date timestamp_ntz")
    labels = spark.createDataFrame([("a", D(2024, 1, 1), 1.5), ("b", D(2024, 1, 2), 0.5)], "ticker string, date date, target double")
    assert [tuple(r) for r in promotion_campaigns(texts, posts, labels).collect()] == [
        (pitch.lower(), 3, 2, T(2024, 1, 1, 8), T(2024, 1, 2), 1.0)]
    assert promotion_campaigns(texts, posts, labels.limit(0)).collect()[0].mean_target is None
    assert promotion_campaigns(texts.limit(0), posts, labels).count() == 0
