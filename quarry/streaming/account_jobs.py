"""Streaming jobs over keyed topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import accounts
from quarry.streaming.common import append_new_rows, for_each_batch, landed_rows, write_new_rows


def ingest_records(
    records: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store each (topic, partition, offset) once, however late it is read.  A
    record read twice is an exact copy, timestamp included."""
    rows = records.select(*accounts.RECORD_COLUMNS)
    return append_new_rows(rows, accounts.RECORD_ID, "timestamp", table_path, checkpoint, trigger)


def route_accounts(
    records: DataFrame,
    allowed: DataFrame,
    checkpoint: str,
    out_path: str,
    kafka_options: dict[str, str] | None = None,
    out_topic: str = "second-topic",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forward distinct records whose stripped key is an allowed account.

    Every forwarded record is stored under ``out_path``, which tells copies
    however late they come.  With ``kafka_options`` the batch also goes to
    ``out_topic``, each value a JSON envelope of the source record.  Input
    offsets are committed to the checkpoint only after both, so delivery to
    the topic is at least once: a replayed batch is sent again.
    """

    def forward(batch: DataFrame, batch_id: int) -> None:
        chosen = accounts.filter_allowlist(batch.select(*accounts.RECORD_COLUMNS), allowed)
        new = write_new_rows(chosen, accounts.RECORD_ID, "timestamp", out_path, batch_id)
        if kafka_options is not None:
            sink = accounts.envelope(new).write.format("kafka").options(**kafka_options)
            sink.option("topic", out_topic).option("kafka.retries", "10").save()

    return for_each_batch(records, forward, checkpoint, trigger or {"processingTime": "5 seconds"})


def read_forwarded(spark: SparkSession, out_path: str) -> DataFrame:
    """The forwarded records."""
    return landed_rows(spark, out_path, accounts.ENVELOPE_SCHEMA)
