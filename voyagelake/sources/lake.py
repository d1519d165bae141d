"""The lake's storage: bronze, silver and gold tables as Parquet folders.

A :class:`Lake` lives under one root path (normally below the cluster's
shared checkpoint folder). Tables are path-based, so their data outlives any
session; ``publish`` also makes them readable by name, as
``bronze.<name>`` and so on, or ``bronze_<lake name>.<name>`` for a named lake.

Bronze tables are append-only and hold one folder per load
(``load_batch=<id>``). A load is written aside and then renamed into place:
readers and change feeds see all of it or nothing, and repeating a load that
is already there changes nothing. This needs storage with an atomic folder
rename, such as HDFS.

Silver and Gold tables are replaced whole on every build. Each build is a new
version in a folder of its own, and one rename makes it the current one. Results
that read an earlier version stay readable, and a build that is cut off leaves
the version before it in place. Old versions stay until someone deletes them,
except those that a long-running stream made and passes to ``overwrite``'s
``keep``.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from voyagelake.session import drop_folder, folder_exists, matches, move_folder

LAYERS = ("bronze", "silver", "gold")
BATCH_COLUMN = "load_batch"

# Versions of replaced tables that this process wrote, oldest first, by table folder.
_written: dict[str, list[str]] = {}


@dataclass(frozen=True)
class Lake:
    """Tables under ``root``; ``name`` keeps the databases of several lakes in one session apart."""

    spark: SparkSession
    root: str
    name: str = ""

    def path(self, table: str) -> str:
        layer, _, name = table.partition(".")
        if layer not in LAYERS or not name:
            raise ValueError(f"table names look like 'bronze.ais_positions', got {table!r}")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return f"{layer}_{self.name}" if self.name else layer

    def published(self, table: str) -> str:
        """The name under which the session can read a published table."""
        layer, _, name = table.partition(".")
        return f"{self.database(layer)}.{name}"

    def create_layers(self) -> None:
        """Create the three layer databases when absent."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root.rstrip('/')}/{layer}'"
            )

    def versions(self, table: str) -> list[str]:
        """Folders of a replaced table's versions, the current one last; none for an append-only table."""
        return sorted(matches(self.spark, f"{self.path(table)}/v[0-9]*-*"))

    def current_path(self, table: str) -> str:
        """The folder that holds a table's current rows."""
        return (self.versions(table) or [self.path(table)])[-1]

    def exists(self, table: str) -> bool:
        """True when the table's folder exists and holds data."""
        if not folder_exists(self.spark, self.path(table)):
            return False
        try:
            self.spark.read.parquet(self.current_path(table)).schema
            return True
        except AnalysisException:
            return False

    def table(self, table: str) -> DataFrame:
        """Current rows of a table (Bronze without its load-batch column)."""
        df = self.spark.read.parquet(self.current_path(table))
        return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.path(table)}/{BATCH_COLUMN}={batch_id}"

    def append_batch(self, df: DataFrame, table: str, batch_id: str) -> None:
        """Add ``df`` as load ``batch_id`` of an append-only table, unless that load is already there."""
        target = self.batch_path(table, batch_id)
        if folder_exists(self.spark, target):
            return
        # Names that start with an underscore are invisible to Spark's readers.
        staged = f"{self.path(table)}/_staged-{uuid.uuid4().hex}"
        df.write.parquet(staged)
        move_folder(self.spark, staged, target)

    def batches(self, table: str) -> set[str]:
        """The loads that an append-only table holds."""
        return {p.rpartition("=")[2] for p in matches(self.spark, self.batch_path(table, "*"))}

    def loads_digest(self, table: str) -> str:
        """A short digest of the loads that an append-only table holds; it changes with every load."""
        return hashlib.sha256(",".join(sorted(self.batches(table))).encode()).hexdigest()[:16]

    def built_from(self, table: str) -> str | None:
        """The digest that a replaced table's current version was built from; null when there is none."""
        versions = self.versions(table)
        return versions[-1].rsplit("-", 2)[1] if versions else None

    def overwrite(self, df: DataFrame, table: str, built_from: str = "", keep: int | None = None) -> int:
        """Make ``df`` a table's current version and return the number of rows written.

        ``built_from`` names the state of the source, to be read back later.
        ``keep`` deletes all but the latest ``keep`` versions that this process wrote.
        """
        obs = Observation(f"rows_{table.replace('.', '_')}")
        staged = f"{self.path(table)}/_staged-{uuid.uuid4().hex}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(staged)
        before = self.versions(table)
        number = int(before[-1].rpartition("/v")[2].partition("-")[0]) + 1 if before else 1
        version = f"{self.path(table)}/v{number:012d}-{built_from}-{uuid.uuid4().hex[:8]}"
        move_folder(self.spark, staged, version)
        mine = _written.setdefault(self.path(table), [])
        mine.append(version)
        while keep is not None and len(mine) > keep:
            drop_folder(self.spark, mine.pop(0))
        return int(obs.get["rows"])

    def count(self, table: str) -> int:
        return self.table(table).count() if self.exists(table) else 0

    def publish(self, table: str) -> None:
        """Make a table's current rows readable by name in the session's catalog."""
        self.create_layers()
        columns = ", ".join(f"`{c}`" for c in self.table(table).columns)
        path = self.current_path(table)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.published(table)} AS SELECT {columns} FROM parquet.`{path}`")
