"""Run streams to completion and write their output exactly once.

Every stage is an ``availableNow`` stream: it processes what has landed, stops,
and the next run resumes from its checkpoint.  Appends go to a Parquet file
sink (exactly once through the sink's own log); keyed tables are written from
``foreachBatch`` through ``KeyedTable.commit``, whose transaction id makes a
replayed micro-batch harmless.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidemark.operators.keyed_table import CODEC, KeyedTable


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raises if the stream failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append a stream to a Parquet table exactly once, waiting for it to finish."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("compression", CODEC).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended to a Parquet table since this stream's last run."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)


def stream_first_seen(
    stream: DataFrame, keys: list[str], event_time: str | None = None, delay: str | None = None
) -> DataFrame:
    """Keep the first row of each key across all runs of a stream.

    Without ``event_time`` the key state never expires (exact, but it grows
    with the number of keys).  With ``event_time`` and ``delay`` the state is
    bounded: a key is forgotten once the watermark passes, so a repeat
    arriving later than ``delay`` is kept again.  Within one micro-batch the
    engine keeps an arbitrary row of a key; reduce the batch first where the
    rows of a key differ.
    """
    if event_time is None:
        return stream.dropDuplicates(keys)
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)


def upsert_sink(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame],
    name: str,
    mode: str = "upsert",
) -> None:
    """For each micro-batch: reduce with ``prepare`` and commit it to ``table``.

    The commit's transaction id is ``name:batch_id``, so a batch replayed
    after a failure finds its commit done and writes nothing twice.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        table.commit(prepare(batch), txn=f"{name}:{batch_id}", mode=mode)

    run_available(stream.writeStream.foreachBatch(each), checkpoint)


def pinned_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    """The schema that an earlier run pinned in ``folder``, if any."""
    try:
        text = spark.read.text(f"{folder.rstrip('/')}/_schema").first()
    except AnalysisException:
        text = None
    return None if text is None else T.StructType.fromJson(json.loads(text[0]))


def pin_schema(spark: SparkSession, folder: str, schema: T.StructType) -> T.StructType:
    """Keep the declared schema beside a checkpoint; later runs reuse the pinned one."""
    if (pinned := pinned_schema(spark, folder)) is not None:
        return pinned
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{folder.rstrip('/')}/_schema")
    return schema
