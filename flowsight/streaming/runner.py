"""Starting and finishing streaming queries.

Jobs run either continuously (``processingTime`` trigger, the live monitor)
or over everything available and then stop (``availableNow``, replays and
scheduled runs).  Progress is checkpointed, so a stopped or failed query
resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "update", processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` writer.

    With ``processing_time`` (e.g. '2 seconds') the query runs until stopped;
    without it, it processes all available input and stops.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def run_available(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update") -> None:
    """Process all available input through ``writer`` and wait for the query to finish."""
    query = start_foreach_batch(stream, writer, checkpoint, output_mode)
    query.awaitTermination()


def run_file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  output_mode: str = "append") -> None:
    """Write a stream to files with the exactly-once file sink, processing all available input."""
    query = (stream.writeStream.outputMode(output_mode).format(fmt).option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
