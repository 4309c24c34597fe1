"""Reading the event topic as a stream into a table, exactly once.

The file sink commits each trigger's files in its metadata log together
with the checkpoint, so readers of the output see every message exactly
once even when a trigger is retried.  A topic whose segments were appended with
`max_messages` gives at most `files_per_trigger` times that many per trigger.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.schemas import MESSAGES
from adtally.sources import topic


def start(spark: SparkSession, topic_folder: str, out_folder: str, checkpoint: str,
          files_per_trigger: int = 1, until_empty: bool = True,
          processing_time: str = "10 seconds") -> StreamingQuery:
    stream = topic.read_stream(spark, topic_folder, MESSAGES, files_per_trigger)
    writer = (stream.writeStream.format("parquet")
              .option("path", out_folder)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if until_empty else writer.trigger(processingTime=processing_time)
    return writer.start()
