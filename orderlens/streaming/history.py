"""Loading JSON Lines history files continuously as they arrive in a folder."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.history import classify_history_lines
from ..sources.zones import Zones


def file_lines(files: DataFrame, folder: str) -> DataFrame:
    """Split whole-file rows (value, file path) into (file_name, line_no, line).

    file_name is the path below `folder`; line_no counts from 1. A final line
    break does not start another line.
    """
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    prefix = "^.*?" + re.escape(os.path.abspath(folder).rstrip("/")) + "/"
    name = F.regexp_replace(F.col("_path"), prefix, "")
    return files.select(name.alias("file_name"), F.posexplode(trimmed).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New history files in `folder` as a stream of (file_name, line_no, line).

    Each file is read whole, so line numbers are exact; a file seen before is
    not read again (the file source remembers it in the checkpoint). A micro-batch
    takes all new files unless `max_files_per_trigger` limits them.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (
        reader.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("value", F.col("_metadata.file_path").alias("_path"))
    )
    return file_lines(files, folder)


def start_history_files(
    spark: SparkSession,
    folder: str,
    zones: Zones,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of arriving history files into the curated history table.

    The merge is idempotent and order-independent (see `Zones.load_history`),
    so a batch repeated after a failure changes nothing.
    """
    lines = read_history_stream(spark, folder, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        zones.load_history(classify_history_lines(batch))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
