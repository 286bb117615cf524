"""Parquet tables by layer and name, published atomically.

Two layouts:

* versioned tables (``write``/``read``), described below, for tables that
  are rebuilt whole;
* partitioned tables (``write_partitioned``/``replace_partitions``), for
  large tables that change a few partitions per run, such as the order fact
  by order month. Each run writes its partitions to a new folder; a small
  versioned table, the manifest, names the current folder of every partition.

Each write of a table lands in a new version folder; Spark's commit writes the
folder's ``_SUCCESS`` marker last, and readers take the newest version that
has one. So a failed or stopped write leaves the previous table in place, a
reader never sees half a table, and a table can be rebuilt from data that
reads its own previous version (an incremental merge). Earlier versions stay
on disk for rollback; pruning them is left to the store's retention policy.

Manifest versions are numbered, and a new one takes the next number by a rename
that fails if another run has taken it. So of two runs that change one table at
the same time, the second is told (``ConcurrentChange``) and can start again
from the first one's result.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import COMPRESSION
from starloom.sources import fs

VERSION_PREFIX = "version-"


class ConcurrentChange(Exception):
    """Another run has changed the table since it was read."""


class TableStore:
    """Tables under ``root/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_version(self, layer: str, name: str) -> str | None:
        """Folder of the newest complete version, or None for no table."""
        done = fs.glob(self.spark, f"{self.location(layer, name)}/{VERSION_PREFIX}*/_SUCCESS")
        if not done:
            return None
        return done[-1].rsplit("/", 1)[0]

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"no table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(version)

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        version = self.current_version(layer, name)
        return None if version is None else self.spark.read.parquet(version)

    def write(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> int:
        """Publish df as the table's new version; returns rows written.

        Rows are counted by an observation during the write itself, so the
        data is computed once.
        """
        return int(self.write_observed(df, layer, name, {}, partition_by)["rows"])

    def write_observed(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        metrics: dict,
        partition_by: tuple[str, ...] = (),
    ) -> dict:
        """Publish df as the table's new version, computing ``metrics``
        (name -> aggregate Column over df's rows) in the same pass. The row
        count is always included as ``rows``."""
        version = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"metrics_{uuid.uuid4().hex}")
        aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in metrics.items()]
        observed = df.observe(obs, *aggs)
        keep = [c for c in df.columns if not c.startswith("_observed_")]
        writer = observed.select(*keep).write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.location(layer, name)}/{version}")
        return dict(obs.get)

    def read_partitioned(self, layer: str, name: str, partitions: list | None = None) -> DataFrame | None:
        """The partitioned table, or None when it was never written. With
        ``partitions``, only the folders of these are listed and read."""
        manifest = self.read_or_none(layer, _manifest(name))
        if manifest is None:
            return None
        entries = manifest.collect()  # a row for each partition
        schema = T.StructType.fromJson(json.loads(entries[0]["schema"]))
        wanted = None if partitions is None else {_label(value) for value in partitions}
        folders = [row["folder"] for row in entries if row["folder"] and (wanted is None or row["partition"] in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def partitions(self, layer: str, name: str) -> DataFrame:
        """The names of the partitioned table's partitions, one row each."""
        return self.read(layer, _manifest(name)).select("partition")

    def change_number(self, layer: str, name: str) -> int:
        """The number of a partitioned table's last change; 0 for no table."""
        version = self.current_version(layer, _manifest(name))
        return int(version.rsplit(VERSION_PREFIX, 1)[1].split("-")[0]) if version else 0

    def note(self, layer: str, name: str) -> str | None:
        """What the last change of a partitioned table noted about it."""
        manifest = self.read_or_none(layer, _manifest(name))
        return manifest.agg(F.max("note")).first()[0] if manifest and "note" in manifest.columns else None

    def write_partitioned(self, df: DataFrame, layer: str, name: str, by: str) -> int:
        """Replace the whole partitioned table; returns rows written."""
        return self._publish_partitions(df, layer, name, by, {}, None, self.change_number(layer, name))

    def replace_partitions(self, df: DataFrame, layer: str, name: str, by: str, partitions: list, note: str | None = None, base: int | None = None) -> int:
        """Replace exactly the listed partitions (values of ``by``) with the
        rows of df; other partitions stay as they are.

        df must hold the complete new contents of every listed partition, and
        may be computed from the table it replaces. All partitions change at
        once, when the manifest's new version is complete: a run that stops
        before leaves the table as it was. The cost of a run follows the
        partitions it touches, not the table's size. ``note`` becomes readable
        with the new rows, never before or after them; None keeps the old one.

        ``base`` is the ``change_number`` before df's own reads of the table, by
        default the present one. Raises ConcurrentChange if another run has
        changed the table since.
        """
        base = self.change_number(layer, name) if base is None else base
        manifest = self.read_or_none(layer, _manifest(name))
        kept = {row["partition"]: row["folder"] for row in manifest.collect() if row["folder"]} if manifest else {}
        for value in partitions:
            kept.pop(_label(value), None)
        note = self.note(layer, name) if note is None else note
        return self._publish_partitions(df, layer, name, by, kept, note, base)

    def _publish_partitions(self, df: DataFrame, layer: str, name: str, by: str, kept: dict[str, str], note: str | None, base: int) -> int:
        data = f"{self.location(layer, name)}/data-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        label = F.coalesce(F.col(by).cast("string"), F.lit(_label(None)))
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .withColumn("_partition", label)
            .write.mode("errorifexists")
            .option("compression", COMPRESSION)
            .partitionBy("_partition")
            .parquet(data)
        )
        written = {path.rsplit("_partition=", 1)[1]: path for path in fs.glob(self.spark, f"{data}/_partition=*")}
        schema = df.schema.json()
        entries = [(part, folder, schema, note) for part, folder in sorted({**kept, **written}.items())]
        entries = entries or [(None, None, schema, note)]
        manifest = self.spark.createDataFrame(entries, "partition string, folder string, schema string, note string").coalesce(1)
        place = self.location(layer, _manifest(name))
        pending = f"{place}/pending-{uuid.uuid4().hex}"
        manifest.write.parquet(pending)
        if not fs.rename_new(self.spark, pending, f"{place}/{VERSION_PREFIX}{base + 1:020d}"):
            raise ConcurrentChange(f"{layer}.{name} has changed since version {base}")
        return int(obs.get["rows"])

    def write_unless_empty(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace the table unless df has no rows; then the old one stays."""
        if df.isEmpty():
            return 0
        return self.write(df, layer, name)


def _manifest(name: str) -> str:
    return f"{name}_partitions"


def _label(value) -> str:
    """A partition's name in the manifest and in its folder."""
    return "none" if value is None else str(value)
