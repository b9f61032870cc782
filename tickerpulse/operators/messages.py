"""The message log: pending placeholders, frontier moves, new placeholder ids and payload patches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.dates import wall_time
from tickerpulse.functions.payloads import MESSAGE_FIELDS, parse_payload
from tickerpulse.operators.activity import distinct_messages
from tickerpulse.schemas import MESSAGES

STRIDES = (10000, 1000, 100)
ID_CAP = 10000
FRONTIER_PARAMETER = "max_post_number"


def pending_messages(messages: DataFrame) -> DataFrame:
    """Ids with a placeholder row (null status). Gaps in the id range are not looked for."""
    return messages.where(F.col("status").isNull()).select("message_id").distinct()


def max_message_id(messages: DataFrame) -> DataFrame:
    """One row: the highest id in the log, placeholders included; 0 for an empty log."""
    return messages.agg(F.coalesce(F.max("message_id"), F.lit(0)).cast("bigint").alias("max_id"))


def parameter_value(parameters: DataFrame, name: str, field: str = "value_int") -> Column:
    """A named high-water mark as a scalar subquery; null when the name is absent."""
    return parameters.where(F.col("name") == F.lit(name)).agg(F.max(field)).scalar()


def advance_frontier(probes: DataFrame, frontier: Column, strides: tuple[int, ...] = STRIDES) -> DataFrame:
    """One row: the new frontier. For each stride s, longest first, probes with status exactly 'Active' and
    frontier + s <= id < frontier + 2s are candidates; the first stride with candidates gives their
    largest id; with none at all the frontier stays."""
    active = probes.where(F.col("status") == F.lit("Active"))
    best = [F.max(F.when((F.col("message_id") >= frontier + F.lit(s)) & (F.col("message_id") < frontier + F.lit(2 * s)),
                         F.col("message_id"))) for s in strides]
    return active.agg(F.coalesce(*best, frontier).cast("bigint").alias("frontier"))


def next_message_ids(messages: DataFrame, frontier: Column, cap: int = ID_CAP) -> DataFrame:
    """Ids from max_id + 1 to min(frontier, max_id + cap), inclusive; none when the frontier is not ahead.

    The range has at most `cap` ids, generated from one row.
    """
    top = max_message_id(messages)
    lo = F.col("max_id") + F.lit(1)
    hi = F.least(frontier, F.col("max_id") + F.lit(cap))
    ids = F.when(lo <= hi, F.sequence(lo.cast("bigint"), hi.cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    return top.select(F.explode(ids).alias("message_id"))


def placeholders(ids: DataFrame) -> DataFrame:
    """Placeholder rows: the id, every other column null."""
    return ids.select(*[F.col("message_id") if f.name == "message_id" else F.lit(None).cast(f.dataType).alias(f.name)
                        for f in MESSAGES.fields])


def set_parameter(parameters: DataFrame, name: str, value: Column, field: str) -> DataFrame:
    """New parameters: the row named exactly `name` gets `field` = value (null included); no row is added."""
    return parameters.withColumn(field, F.when(F.col("name") == F.lit(name), value).otherwise(F.col(field)))


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with their typed fields: has_<key> flags, <key> values and `usable`."""
    p = parse_payload(F.col("payload"))
    cols = {"usable": p.usable}
    for key in MESSAGE_FIELDS:
        cols[f"has_{key}"] = p.has[key]
        cols[f"v_{key}"] = p.values[key]
    return payloads.select("message_id", "fetched_at", "payload", *[c.alias(n) for n, c in cols.items()])


def latest_payloads(payloads: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Per message_id the newest usable payload: latest fetched_at, then greatest payload text.

    A hash aggregate of max(struct): partial aggregation combines each id's payloads before the shuffle.
    """
    parsed = parsed_payloads(payloads).where(F.col("usable"))
    fields = [c for c in parsed.columns if c.startswith(("has_", "v_"))]
    best = parsed.groupBy("message_id").agg(F.max(F.struct("fetched_at", "payload", *fields)).alias("_w"))
    out = ["fetched_at", "payload"] + (fields if keep_fields else [])
    return best.select("message_id", *[F.col(f"_w.{c}").alias(c) for c in out])


def patched(messages: DataFrame, patches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Overwrite each column whose key the patch holds; stamp updated_date on patched rows."""
    joined = messages.join(patches.withColumn("_hit", F.lit(True)), "message_id", "left")
    cols = []
    for f in MESSAGES.fields:
        if f.name in MESSAGE_FIELDS:
            c = F.when(F.col(f"has_{f.name}") == F.lit(True), F.col(f"v_{f.name}")).otherwise(F.col(f.name))
        elif f.name == "updated_date":
            c = F.when(F.col("_hit"), wall_time(as_of)).otherwise(F.col(f.name))
        else:
            c = F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return joined.select(*cols)


def patch_messages(messages: DataFrame, payloads: DataFrame, as_of: dt.datetime,
                   pending_only: bool = False) -> DataFrame:
    """New message log: each distinct message with a newest usable payload gets the columns that payload
    holds overwritten and updated_date = as_of. With `pending_only`, only placeholders are patched.
    Payloads for ids not in the log add nothing.

    The log is shuffled once by message_id (for de-duplication); the payload side is aggregated by the
    same key, so the join needs no further exchange.
    """
    msgs = distinct_messages(messages, by_id=True)
    patches = latest_payloads(payloads, keep_fields=True)
    if pending_only:
        patches = patches.join(pending_messages(messages), "message_id", "left_semi")
    return patched(msgs, patches.drop("fetched_at", "payload"), as_of)


def applied_payloads(messages: DataFrame, payloads: DataFrame) -> DataFrame:
    """The newest usable payload of every pending message: what an intake run applies."""
    patches = latest_payloads(payloads, keep_fields=True)
    return patches.join(pending_messages(messages), "message_id", "left_semi")


def arrival_patches(pending_ids: DataFrame, payloads: DataFrame) -> DataFrame:
    """Payloads applied one arrival after another, in fetched_at order, to messages pending at arrival.

    Payloads sharing a fetched_at arrive together; among them the greatest payload text counts last. An
    arrival applies while the message is still pending; the first arrival after which its status is not
    null closes it. Returns the applied payload rows (typed), which depend only on that order, not on how
    arrivals were grouped into batches.
    """
    parsed = (parsed_payloads(payloads).where(F.col("usable")).join(pending_ids, "message_id", "left_semi")
              .repartition("message_id"))  # one exchange serves both windows below
    same_arrival = Window.partitionBy("message_id", "fetched_at")
    last_status = F.max(F.when(F.col("has_status"), F.struct("payload", "v_status"))).over(same_arrival)
    closes = last_status["v_status"].isNotNull()
    first_close = F.min(F.when(F.col("_closes"), F.col("fetched_at"))).over(Window.partitionBy("message_id"))
    return (parsed.withColumn("_closes", closes)
            .withColumn("_first_close", first_close)
            .where(F.col("_first_close").isNull() | (F.col("fetched_at") <= F.col("_first_close")))
            .drop("_closes", "_first_close"))


def fold_patches(applied: DataFrame) -> DataFrame:
    """Per message_id, each field from the last applied payload (by fetched_at, then payload text) holding it."""
    aggs = []
    for key in MESSAGE_FIELDS:
        last = F.max(F.when(F.col(f"has_{key}"), F.struct("fetched_at", "payload", F.col(f"v_{key}").alias("v"))))
        aggs += [F.max(F.col(f"has_{key}")).alias(f"has_{key}"), last["v"].alias(f"v_{key}")]
    return applied.groupBy("message_id").agg(*aggs)


def stream_patch_messages(messages: DataFrame, applied: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New message log after a sequence of arrivals: the applied payloads folded per id and patched in."""
    msgs = distinct_messages(messages, by_id=True)
    return patched(msgs, fold_patches(applied), as_of)
