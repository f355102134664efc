"""Structured Streaming jobs over friend-list files as they land.

Each job reads a landing folder with the file source, so progress (which
files have been consumed) lives in the query's checkpoint folder and a
restarted query picks up exactly the files it has not processed.  Sinks are
either the Parquet file sink (exactly-once through its commit log) or a
``foreachBatch`` fold into a store whose writes are idempotent per batch id.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from cofriends.operators import DEFAULT_BLOCK_SIZE, distinct_edges
from cofriends.operators.requests import answer_requests, request_sessions
from cofriends.sources import malformed_friend_lines, parse_friend_lines
from cofriends.streaming import store

MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
FRIEND_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)
PAIR_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("person_x", StringType()),
        StructField("person_y", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("client", StringType()),
    ]
)


def read_landing(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files that land in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_malformed_lines_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every malformed line of newly landed files to a Parquet folder.

    Output rows are ``file_name, line_no, value, reason, landed_at``; earlier
    output is never rewritten, and the file sink's commit log makes each
    row appear once across restarts.
    """
    lines = read_landing(spark, source_dir, FRIEND_LINES_SCHEMA)
    bad = malformed_friend_lines(lines).select("file_name", "line_no", "value", "reason", "landed_at")
    writer = bad.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now, interval)


def batch_label(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """A label for one micro-batch that no other stream uses.

    Batch numbers start at 0 in every new checkpoint folder, so the stream's id,
    which Spark keeps in that folder, is part of the label.
    """
    stream_id = json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()["value"])["id"]
    return f"{stream_id}-{batch_id}"


def start_common_friends_stream(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> StreamingQuery:
    """Keep the all-pairs common friends in ``store_dir`` current as files land.

    Each micro-batch quarantines its malformed rows and folds its edges into
    the stored result (see :mod:`cofriends.streaming.store`); the store must
    exist (:func:`cofriends.streaming.store.create_store`).
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.fold_lines(batch, store_dir, batch_label(batch.sparkSession, checkpoint_dir, batch_id), block_size)
        finally:
            batch.unpersist()

    lines = read_landing(spark, source_dir, FRIEND_LINES_SCHEMA)
    return _start(lines.writeStream.foreachBatch(fold), checkpoint_dir, available_now, interval)


def start_friend_index_stream(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the stored edges behind the friend index as files land.

    Each batch adds only the edges no earlier batch brought; the index for
    lookups is :func:`cofriends.streaming.store.read_index`, or
    :func:`cofriends.streaming.store.find_listers` for one friend.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        edges = distinct_edges(parse_friend_lines(batch, "drop"))
        label = batch_label(batch.sparkSession, checkpoint_dir, batch_id)
        new_edges = store.new_batch_edges(batch.sparkSession, store_dir, edges, label)
        store.append_edges(new_edges, store_dir, label)

    lines = read_landing(spark, source_dir, FRIEND_LINES_SCHEMA)
    return _start(lines.writeStream.foreachBatch(fold), checkpoint_dir, available_now, interval)


def materialize_edges(edges: DataFrame, path: str) -> DataFrame:
    """Write distinct edges once to a new folder and read them back, the fixed side of a lookup stream."""
    edges.write.mode("errorifexists").parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def start_request_answers_stream(
    spark: SparkSession,
    requests_dir: str,
    edges: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Answer mutual-friend lookups as they arrive, against fixed friend lists.

    ``edges`` is a distinct ``person, friend`` table.  The answers of each
    micro-batch go to a partition of their own under ``output_dir``, which a
    rerun of the batch replaces, so each request is answered exactly once;
    :func:`cofriends.streaming.store.read_answers` reads them.
    """

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            label = batch_label(batch.sparkSession, checkpoint_dir, batch_id)
            store.save_answers(answer_requests(batch, edges), output_dir, label)
        finally:
            batch.unpersist()

    requests = read_landing(spark, requests_dir, PAIR_REQUESTS_SCHEMA)
    return _start(requests.writeStream.foreachBatch(answer), checkpoint_dir, available_now, interval)


def start_request_sessions_stream(
    spark: SparkSession,
    requests_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    gap: str = "30 minutes",
    latest: str = "7 days",
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Group each client's lookups into sessions as they arrive.

    A session is written once, to a Parquet folder, when no request can join it any more:
    requests may come up to ``latest`` after newer ones, and later ones are left out. So the
    state holds the sessions of about that time, however long the stream runs. The sessions that are
    still open when the query stops are kept in its checkpoint.
    """
    requests = read_landing(spark, requests_dir, PAIR_REQUESTS_SCHEMA).withWatermark("requested_at", latest)
    writer = request_sessions(requests, gap).writeStream.format("parquet").option("path", output_dir).outputMode("append")
    # Requests of a busy client are merged into sessions before the shuffle. The query copies its settings when it starts.
    before = spark.conf.get(MERGE_BEFORE_SHUFFLE)
    spark.conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        return _start(writer, checkpoint_dir, available_now, interval)
    finally:
        spark.conf.set(MERGE_BEFORE_SHUFFLE, before)
