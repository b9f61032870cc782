"""Redirect chains and the boards that take a ticker through them, on small rows built here."""

import datetime as dt
import random

import pytest

from tickerpulse.operators.redirects import redirect_chains
from tickerpulse.schemas import REDIRECTS

T = dt.datetime


def seen(spark, links):
    """links: (url, target[, day])."""
    return spark.createDataFrame([(i, link[0], link[1], T(2024, 1, *(link[2:] or (1,)))) for i, link in enumerate(links)], REDIRECTS)


def chains(df):
    rows = redirect_chains(df).collect()
    assert len({r.url for r in rows}) == len(rows)
    return {r.url: (r.final_url, r.hops) for r in rows}


def followed(links):
    """The same by walking every chain one step at a time."""
    latest = {}
    for i, (url, target, *day) in enumerate(links):
        latest[url] = max(latest.get(url, ()), (day or [1], i, target))
    found = {}
    for url in latest:
        at, hops = url, 0
        while at in latest and hops <= len(latest):
            at, hops = latest[at][2], hops + 1
        found[url] = (None, None) if at in latest else (at, hops)
    return found


def test_chains_end_or_loop(spark):
    got = chains(seen(spark, [("a", "b"), ("b", "c"), ("self", "self"), ("x", "y"), ("y", "x"), ("into", "x"), ("A", "b?q=1")]))
    none = (None, None)
    assert got == {"a": ("c", 2), "b": ("c", 1), "self": none, "x": none, "y": none, "into": none, "A": ("b?q=1", 1)}


def test_latest_redirect_counts(spark):
    links = [("a", "old", 1), ("a", "new", 3), ("a", "older", 2), ("b", "first", 1), ("b", "second", 1)]
    want = {"a": ("new", 1), "b": ("second", 1)}
    assert chains(seen(spark, links)) == want
    assert chains(seen(spark, [*links, ("a", "new", 4)])) == want
    assert chains(seen(spark, []).limit(0)) == {}


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_equal_a_walk(spark, seed):
    rng = random.Random(seed)
    links = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    links += [(f"n{rng.randrange(60)}", f"n{rng.randrange(90)}", rng.randrange(1, 9)) for _ in range(90)]
    links += [(f"m{i}", "c0") for i in range(30)]
    assert chains(seen(spark, links)) == followed(links)


def board(key, code, ticker=None, available=True):
    return (key, None, None, code, None, "active", "usotc" if ticker else None, ticker, available, T(2020, 1, 1), None)
