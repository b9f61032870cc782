"""Jobs for the message log: frontier, placeholders, payload intake and board registration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.payloads import parse_payload
from tickerpulse.operators import boards, coverage
from tickerpulse.operators import messages as msg
from tickerpulse.operators.activity import distinct_messages
from tickerpulse.plans import intake
from tickerpulse.session import checkpoint_dir
from tickerpulse.sources import TableStore
from tickerpulse.sources.feeds import parse_message_feed


def max_message_id(spark: SparkSession, root: str) -> DataFrame:
    return msg.max_message_id(TableStore(spark, root).read("messages"))


def pending_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.pending_messages(TableStore(spark, root).read("messages"))


def advance_frontier(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """The new frontier from the probes; writes parameters with max_post_number set to it."""
    store = TableStore(spark, root, target_root)
    parameters = store.read("parameters")
    frontier = msg.advance_frontier(store.read("probes"), msg.parameter_value(parameters, msg.FRONTIER_PARAMETER))
    written = store.publish("parameters", msg.set_parameter(parameters, msg.FRONTIER_PARAMETER, frontier.scalar(),
                                                            "value_int"))
    return written.where(F.col("name") == F.lit(msg.FRONTIER_PARAMETER)).select(F.col("value_int").alias("frontier"))


def next_message_ids(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    frontier = msg.parameter_value(store.read("parameters"), msg.FRONTIER_PARAMETER)
    return msg.next_message_ids(store.read("messages"), frontier)


def extend_message_log(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """One run of the ten-minute job: writes parameters, appends placeholders, returns the new log."""
    store = TableStore(spark, root, target_root)
    parameters, added, _ = intake.extend_message_log(store.read("messages"), store.read("parameters"),
                                                     store.read("probes"))
    checkpoint_dir(spark)
    added = added.checkpoint(eager=True)
    store.replace("parameters", parameters)
    store.append("messages", added)
    return store.publish("messages")


def catch_up_message_log(spark: SparkSession, root: str, target_root: str | None = None,
                         max_runs: int | None = None) -> DataFrame:
    """Repeat the log extension, each run reading what the previous one wrote, until a run adds nothing
    and leaves the frontier where it was. Each run's placeholders (at most 10,000) are appended before
    the next run starts; the loop reads back two numbers per run to decide whether to go on.

    The log is scanned once for its highest id. After that, a run's highest id is the larger of the
    previous one and the placeholders that run appended, kept as a one-row checkpointed table.
    """
    store = TableStore(spark, root, target_root)
    checkpoint_dir(spark)
    top = msg.max_message_id(store.read("messages")).checkpoint(eager=True)
    runs = 0
    while max_runs is None or runs < max_runs:
        parameters = store.read("parameters")
        before = parameters.where(F.col("name") == F.lit(msg.FRONTIER_PARAMETER)).agg(F.max("value_int")).first()[0]
        log_top = top.select(F.col("max_id").alias("message_id"))
        new_parameters, added = intake.log_extension(log_top, parameters, store.read("probes"))
        added = added.checkpoint(eager=True)
        written = store.replace("parameters", new_parameters)
        after = written.where(F.col("name") == F.lit(msg.FRONTIER_PARAMETER)).agg(F.max("value_int")).first()[0]
        count = added.count()
        if count:
            store.append("messages", added)
            top = msg.max_message_id(log_top.unionByName(added.select("message_id"))).checkpoint(eager=True)
        runs += 1
        if count == 0 and after == before:
            break
    return store.publish("messages")


def load_message_feed(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Typed payload rows; payloads that are not JSON objects are also written to payload_quarantine."""
    store = TableStore(spark, root, target_root)
    payloads = store.read("payloads")
    store.publish("payload_quarantine", payloads.where(~parse_payload(F.col("payload")).is_object))
    return parse_message_feed(payloads)


def latest_payloads(spark: SparkSession, root: str) -> DataFrame:
    return msg.latest_payloads(TableStore(spark, root).read("payloads"))


def patch_messages(spark: SparkSession, root: str, as_of: dt.datetime = intake.AS_OF) -> DataFrame:
    store = TableStore(spark, root)
    return msg.patch_messages(store.read("messages"), store.read("payloads"), as_of)


def ingest_messages(spark: SparkSession, root: str, target_root: str | None = None,
                    as_of: dt.datetime = intake.AS_OF) -> DataFrame:
    """Hourly intake: fill pending placeholders, register new boards; writes messages and symbols."""
    return _run_intake(TableStore(spark, root, target_root), None, as_of)


def _run_intake(store: TableStore, payloads: DataFrame | None, as_of: dt.datetime) -> DataFrame:
    """One intake run with the given payloads, or all of the table's. Once the log lies in ranges of ids, only those with
    an applied payload are rewritten."""
    checkpoint_dir(store.spark)
    payloads = store.read("payloads") if payloads is None else payloads
    in_ranges = store.in_ranges("messages")
    # The applied payloads feed both new tables; they are payload-sized, so one checkpoint serves both.
    applied = msg.applied_payloads(store.read("messages", payloads if in_ranges else None), payloads).checkpoint(eager=True)
    messages = store.read("messages", applied if in_ranges else None)
    new_messages, new_symbols = intake.apply_intake(messages, applied, store.read("symbols"), as_of)
    store.replace("symbols", new_symbols)
    store.replace_ranges("messages", new_messages)
    return store.publish("messages")


def replay_missed_intake(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """After an outage: one intake run for each day on which payloads were fetched, earliest first.

    Every run takes its day's payloads, stamps the midnight that ends the day, and publishes messages and symbols before
    the next one reads them. After a failure, running the job again gives the same tables as one that never stopped,
    whether it starts from the first tables or from those that the failed run left.
    """
    store = TableStore(spark, root, target_root)
    checkpoint_dir(spark)
    fetched = F.to_date("fetched_at")
    days = store.read("payloads").select(fetched.alias("day")).distinct().orderBy("day").collect()
    for (day,) in days:
        _run_intake(store, store.read("payloads").where(fetched == F.lit(day)), dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
    return store.read("messages") if days else store.publish("messages", distinct_messages(store.read("messages")))


def intake_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How complete each day's messages are, and how late they arrived."""
    return coverage.intake_coverage(TableStore(spark, root).read("messages"))


def unknown_boards(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return boards.unknown_boards(store.read("payloads"), store.read("symbols"))


def register_boards(spark: SparkSession, root: str, target_root: str | None = None,
                    as_of: dt.datetime = intake.AS_OF) -> DataFrame:
    """Add every unknown payload board code to the registry once; writes symbols."""
    store = TableStore(spark, root, target_root)
    symbols = store.read("symbols")
    new_codes = boards.unknown_boards(store.read("payloads"), symbols).select("board_code")
    return store.publish("symbols", boards.register_boards(symbols, new_codes, as_of))


def parse_board_codes(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    return boards.parse_board_codes(store.read("messages"), store.read("payloads"))
