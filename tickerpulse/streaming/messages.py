"""Fetched payloads applied to the message log as they arrive.

State: `applied/batch=<id>` holds the typed payload rows each batch applied, `ranges/batch=<id>` the new state of the
ranges of ids it touched, `boards/batch=<id>` all boards registered so far, `pending/batch=<id>` the ids still pending
after it, and `top/batch=<id>` the highest log id seen. Batch n starts from what batch n - 1 left and reads one version of
each range it touches, so its work grows with the batch and the pending queue, not with the number of batches. A payload
for a message filled before it arrived changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.operators.activity import distinct_messages, spread_by_id
from tickerpulse.operators.boards import register_boards, unknown_codes
from tickerpulse.operators.messages import (arrival_patches, fold_patches, max_message_id, pending_messages,
                                            placeholders, stream_patch_messages)
from tickerpulse.plans.intake import AS_OF
from tickerpulse.schemas import MESSAGES, PAYLOADS, SYMBOLS, _schema
from tickerpulse.session import checkpoint_dir
from tickerpulse.sources.tables import IDS_PER_RANGE, RANGE, by_range, id_range, read_table, table_path
from tickerpulse.streaming.common import batch_path, file_stream, latest_parts, read_batches, run_to_end, save_parts

PENDING = _schema("message_id bigint")
TOP = _schema("max_id bigint")
APPLIED = _schema(
    "message_id bigint, fetched_at timestamp_ntz, payload string, usable boolean, "
    "has_status boolean, v_status string, has_board_code boolean, v_board_code string, "
    "has_message_date boolean, v_message_date timestamp_ntz, has_sentiment_polarity boolean, "
    "v_sentiment_polarity double, has_sentiment_subjectivity boolean, v_sentiment_subjectivity double")


def _write_messages(rows: DataFrame, output_root: str) -> None:
    """Bring the ranges of ids in `rows` up to date in the output table; a repeated batch restores what a crash left undone."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE)
     .parquet(table_path(output_root, "messages")))


def run_message_stream(spark: SparkSession, landing_dir: str, messages: DataFrame, symbols: DataFrame,
                       state_dir: str, checkpoint_location: str, as_of: dt.datetime = AS_OF,
                       max_files_per_trigger: int = 1, fmt: str = "parquet",
                       log_path: str | None = None, output_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Process every landed payload file, oldest first; return the new (messages, symbols).

    Both tables are written under `output_root` (by default in the state folder) after each arrival. That folder must
    not hold the tables that the stream reads.

    With `log_path` (the message log's Parquet folder), each batch also takes in placeholders appended to
    the log since the batch before (ids above the highest id seen, a filter Parquet statistics can skip on).
    """
    checkpoint_dir(spark)
    output_root = output_root or f"{state_dir.rstrip('/')}/tables"

    def current_log() -> DataFrame:
        return spark.read.schema(MESSAGES).parquet(log_path) if log_path else messages

    def apply(batch: DataFrame, batch_id: int) -> None:
        added_ids = None
        if batch_id == 0:
            log = current_log()
            pending = pending_messages(log)
            top = max_message_id(log)
        else:
            pending = spark.read.schema(PENDING).parquet(batch_path(state_dir, "pending", batch_id - 1))
            top = spark.read.schema(TOP).parquet(batch_path(state_dir, "top", batch_id - 1))
            if log_path:
                seen = top.first()[0]  # one number per batch, so the filter below is pushed to the scan
                added_ids = current_log().where(F.col("message_id") > seen)
                pending = pending.unionByName(pending_messages(added_ids))
                top = max_message_id(added_ids.unionByName(
                    placeholders(top.select(F.col("max_id").alias("message_id")))))
        top.write.mode("overwrite").parquet(batch_path(state_dir, "top", batch_id))
        # An arrival may be one file, which one task reads; parsing its payloads is work for all.
        batch = spread_by_id(batch).checkpoint()
        applied = arrival_patches(pending, batch).select(*APPLIED.fieldNames())
        applied.write.mode("overwrite").parquet(batch_path(state_dir, "applied", batch_id))
        written = spark.read.schema(APPLIED).parquet(batch_path(state_dir, "applied", batch_id))
        closed = fold_patches(written).where(F.col("has_status") & F.col("v_status").isNotNull()).select("message_id")
        pending.join(closed, "message_id", "left_anti").write.mode("overwrite").parquet(
            batch_path(state_dir, "pending", batch_id))
        boards = (spark.read.schema(SYMBOLS).parquet(batch_path(state_dir, "boards", batch_id - 1)) if batch_id
                  else spark.createDataFrame([], SYMBOLS))
        registry = symbols.unionByName(boards)
        codes = (written.where(F.col("has_board_code") & F.col("v_board_code").isNotNull())
                 .select(F.col("v_board_code").alias("board_code")).distinct())
        added = register_boards(registry, unknown_codes(codes, registry), as_of).join(registry.select("board_code"), "board_code", "left_anti")
        boards.unionByName(added.select(*SYMBOLS.fieldNames())).write.mode("overwrite").parquet(batch_path(state_dir, "boards", batch_id))
        symbols.unionByName(spark.read.schema(SYMBOLS).parquet(batch_path(state_dir, "boards", batch_id))).write.mode(
            "overwrite").parquet(table_path(output_root, "symbols"))
        update_ranges(written, added_ids, batch_id)

    def update_ranges(written: DataFrame, added: DataFrame | None, batch_id: int) -> None:
        if batch_id == 0:
            _write_messages(by_range(distinct_messages(current_log()), current_log()), output_root)
        touched = written.select("message_id")
        if added is not None:
            touched = touched.unionByName(added.select("message_id"))
        ranges = [r for (r,) in touched.select(id_range()).distinct().collect()]
        if not ranges:
            save_parts(current_log().limit(0).withColumn(RANGE, id_range()), state_dir, "ranges", RANGE, batch_id)
            return
        rows, saved = latest_parts(spark, state_dir, "ranges", MESSAGES, RANGE, [str(r) for r in ranges], batch_id)
        if saved and added is not None:
            rows = rows.unionByName(added.where(id_range().isin([int(r) for r in saved])))
        if fresh := [r for r in ranges if str(r) not in saved]:
            # Plain bounds reach the log's scan.
            bounds = F.col("message_id").between(min(fresh) * IDS_PER_RANGE, (max(fresh) + 1) * IDS_PER_RANGE - 1)
            rows = rows.unionByName(current_log().where(bounds & id_range().isin(fresh)))
        new = stream_patch_messages(rows, written, as_of)
        _write_messages(save_parts(by_range(new, rows), state_dir, "ranges", RANGE, batch_id), output_root)

    stream = file_stream(spark, landing_dir, PAYLOADS, fmt, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(apply), checkpoint_location)
    if not read_batches(spark, state_dir, "top", TOP).take(1):
        _write_messages(by_range(distinct_messages(current_log()), current_log()), output_root)  # nothing has arrived yet
        symbols.write.mode("overwrite").parquet(table_path(output_root, "symbols"))
    return (read_table(spark, output_root, "messages").select(*MESSAGES.fieldNames()),
            read_table(spark, output_root, "symbols"))
