"""The landing area: files as they arrive, one row per line.

A landing area is read as a line table ``(source_file, line_no, landed_at,
raw_line)``. Two layouts are supported:

* line tables already captured as Parquet (``{root}/{source}_lines.parquet``),
  which is how the feed collectors hand files over;
* raw landed text files under a directory, read with :func:`read_text_files`,
  which turns each file into its numbered lines on the executors.

Only names with the source's extension are data; stray copies (``.txt``,
``.json.tmp``, ``.csv.bak``) are skipped by name before any parsing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelake.schemas import LINE_SCHEMA

# Source name -> (line table name, data file extension).
SOURCES = {
    "ais": ("ais_lines", ".json"),
    "weather": ("weather_lines", ".json"),
    "schedules": ("schedule_lines", ".csv"),
    "port_notices": ("notice_lines", ".json"),
    "media": ("media_lines", ".json"),
}


def extension_of(source: str) -> str:
    return SOURCES[source][1]


def data_files_only(lines: DataFrame, source: str) -> DataFrame:
    """Keep lines of files whose name ends with the source's extension.

    ``endswith`` is pushed to the Parquet scan as a string filter.
    """
    return lines.where(F.col("source_file").endswith(extension_of(source)))


# Lines that one task parses at most when a table is spread: some 50 MB of position reports.
LINES_PER_TASK = 250_000


def spread(lines: DataFrame) -> DataFrame:
    """Spread a line table over all cores when its scan leaves too many lines to one task.

    Parsing dominates the loads, so a landing table packed into one or two
    Parquet row groups would leave most cores idle. A round-robin
    redistribution of the raw lines costs one shuffle of text and is done
    only then, or when a scan packs so many files into each split that a task's
    share would grow with the table; other landing areas are left as read. The
    number of splits doesn't tell: all but one split of a row group are empty. A
    large table gets more parts than there are cores.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    # Reads no column: row counts come from the files' footers.
    splits = lines.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
    total, most = splits.agg(F.sum("n"), F.max("n")).first()
    if total and most > min(2 * total / cores, 4 * LINES_PER_TASK):
        return lines.repartition(max(cores, math.ceil(total / LINES_PER_TASK)))
    return lines


@dataclass(frozen=True)
class LandingArea:
    """Line tables of the five sources (plus search requests) under one root path."""

    spark: SparkSession
    root: str

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def lines(self, source: str) -> DataFrame:
        """All landed lines of ``source``, stray files included."""
        return spread(self.spark.read.parquet(self.table_path(SOURCES[source][0])))

    def search_requests(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path("search_requests"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))


# File streams normally ignore files more than a week older than the newest
# one seen; backfilled or late files must still load, so the limit is longer
# than any file's age.
NO_AGE_LIMIT = "100000d"


def matching_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep lines of files whose path matches the regular expression ``pattern``."""
    return lines.where(F.col("source_file").rlike(pattern))


def read_text_files(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    glob: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Raw landed files under ``path`` (all sub-folders) as a line table.

    Each file is read whole and split into numbered lines on the executor
    that reads it, so line numbers are exact; ``landed_at`` is the file's
    modification time. ``glob`` filters file names while listing (for
    example ``*.json``); ``pattern`` is a regular expression the full path
    must match. With ``stream=True`` the result is a streaming DataFrame that
    sees each new file once.
    """
    reader = spark.readStream.option("maxFileAge", NO_AGE_LIMIT) if stream else spark.read
    reader = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )
    if pattern:
        files = matching_files(files, pattern)
    lines = files.select(
        "source_file",
        "landed_at",
        F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "raw_line"),
    )
    # A trailing newline yields an empty last line, which the loads skip as blank.
    return lines.select(
        "source_file",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        "landed_at",
        "raw_line",
    ).select(*[f.name for f in LINE_SCHEMA.fields])
