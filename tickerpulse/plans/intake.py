"""Message intake: extending the log to the probed frontier, and applying fetched payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.boards import register_boards, unknown_codes
from tickerpulse.operators.activity import distinct_messages
from tickerpulse.operators.messages import (FRONTIER_PARAMETER, ID_CAP, advance_frontier, applied_payloads,
                                            next_message_ids, parameter_value, patched, placeholders,
                                            set_parameter)

AS_OF = dt.datetime(2024, 7, 1)


def log_extension(message_ids: DataFrame, parameters: DataFrame, probes: DataFrame,
                  cap: int = ID_CAP) -> tuple[DataFrame, DataFrame]:
    """One run's changes: (new parameters with the probed frontier, placeholder rows up to it, at most `cap`).

    Only the highest id of `message_ids` is used, so a one-row table of it serves as well as the log.
    """
    frontier = advance_frontier(probes, parameter_value(parameters, FRONTIER_PARAMETER)).scalar()
    new_parameters = set_parameter(parameters, FRONTIER_PARAMETER, frontier, "value_int")
    return new_parameters, placeholders(next_message_ids(message_ids, frontier, cap))


def extend_message_log(messages: DataFrame, parameters: DataFrame, probes: DataFrame,
                       cap: int = ID_CAP) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One run: move the frontier by the probes, then queue placeholders up to it, at most `cap`.

    Returns (new parameters, placeholder rows, new messages = old rows with repeats kept + placeholders).
    """
    new_parameters, added = log_extension(messages, parameters, probes, cap)
    return new_parameters, added, messages.unionByName(added)


def apply_intake(messages: DataFrame, applied: DataFrame, symbols: DataFrame,
                 as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """(new messages, new symbols) from the payloads an intake run applies (see `applied_payloads`)."""
    fields = applied.drop("fetched_at", "payload")
    new_messages = patched(distinct_messages(messages, by_id=True), fields, as_of)
    codes = applied.where(F.col("has_board_code")).select(F.col("v_board_code").alias("board_code"))
    new_codes = unknown_codes(codes.where(F.col("board_code").isNotNull()).distinct(), symbols)
    return new_messages, register_boards(symbols, new_codes, as_of)


def ingest_messages(messages: DataFrame, payloads: DataFrame, symbols: DataFrame,
                    as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Fill pending placeholders from their newest usable payload and register boards first seen in the
    applied payloads. Returns (new messages, new symbols); replaying the same payloads changes nothing."""
    return apply_intake(messages, applied_payloads(messages, payloads), symbols, as_of)
