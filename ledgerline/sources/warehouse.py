"""The warehouse table store: Parquet tables with atomic multi-table commits.

Each commit writes every changed table to a fresh folder, then publishes a new
numbered manifest that maps every table name to its current folder.  The manifest
is written under another name and then renamed without overwriting, so a writer that
dies leaves no half-written version, two writers cannot both publish the same one, and
readers always see a set of tables that was committed together: both marts or neither, facts
together with their checkpoint.  Logs, which only grow, are plain partitioned datasets beside them.  A table is never overwritten in place, so a plan may read a table and
write its successor in the same job.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFESTS = "_manifests"


class CommitConflict(RuntimeError):
    """Another writer published the same manifest version first."""


_PART = "__part"


@dataclass
class PartReplace:
    """New rows for some partitions of a partitioned table.

    ``rows`` holds the complete new content of every partition in ``touched``
    (partition value = ``key`` as text); touched partitions left without rows
    disappear, all other partitions of the table stay as they are.
    """
    rows: DataFrame
    key: Column
    touched: list[str]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- manifests -------------------------------------------------------------
    def _manifest_dir(self):
        return self._Path(f"{self.root}/{_MANIFESTS}")

    def version(self) -> int:
        """The latest published version; 0 for an empty warehouse."""
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return 0
        best = 0
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                best = max(best, int(name[:-5]))
        return best

    def _read_manifest(self, v: int) -> dict:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(f"{self.root}/{_MANIFESTS}/{v:012d}.json"))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return json.loads(text)

    def manifest(self, version: int | None = None) -> dict:
        """The manifest of ``version`` (default: the latest complete one)."""
        v = self.version() if version is None else version
        while v > 0:
            try:
                return self._read_manifest(v)
            except ValueError:
                if version is not None:
                    raise
                v -= 1  # a manifest still being written is not yet published
        return {"version": 0, "tables": {}, "meta": {}}

    # -- tables ----------------------------------------------------------------
    def tables(self) -> list[str]:
        return sorted(self.manifest()["tables"])

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def read(self, name: str, manifest: dict | None = None) -> DataFrame:
        m = self.manifest() if manifest is None else manifest
        if name not in m["tables"]:
            raise KeyError(f"table {name!r} is not in the warehouse")
        entry = m["tables"][name]
        if isinstance(entry, str):
            return self.spark.read.parquet(f"{self.root}/{entry}")
        return self._read_parts(entry, list(entry["parts"]))

    def read_parts(self, name: str, values: list[str], manifest: dict | None = None) -> DataFrame:
        """Only the named partitions of a partitioned table (pruned in the manifest)."""
        entry = (manifest or self.manifest())["tables"][name]
        return self._read_parts(entry, [v for v in values if v in entry["parts"]])

    def _read_parts(self, entry: dict, values: list[str]) -> DataFrame:
        """Read live partitions folder by folder of the commits that wrote them.

        Each commit folder is read once with a filter on the partition column, so
        Spark prunes the partitions that are no longer live and lists one folder
        instead of one path per partition.
        """
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        if not values:
            return self.spark.createDataFrame([], schema)
        by_folder: dict[str, list[str]] = {}
        for v in values:
            by_folder.setdefault(entry["parts"][v].rpartition("/")[0], []).append(v)
        with_part = T.StructType(schema.fields + [T.StructField(_PART, T.StringType())])
        out = None
        for folder, vs in sorted(by_folder.items()):
            df = (self.spark.read.schema(with_part).parquet(f"{self.root}/{folder}")
                  .where(F.col(_PART).isin(vs)).drop(_PART))
            out = df if out is None else out.unionByName(df)
        return out

    def written(self, name: str) -> int:
        """The version that last wrote ``name``; 0 if none did."""
        return self.manifest().get("written", {}).get(name, 0)

    def partitions(self, name: str) -> list[str]:
        entry = self.manifest()["tables"].get(name)
        return [] if entry is None or isinstance(entry, str) else sorted(entry["parts"])

    def meta(self) -> dict:
        return self.manifest()["meta"]

    def commit(self, tables: dict[str, DataFrame], meta: dict | None = None,
               parts: dict[str, PartReplace] | None = None) -> int:
        """Write ``tables`` (whole) and ``parts`` (some partitions), publish them
        together with ``meta``; returns the new version.

        Data files are written first; only the final manifest creation makes them
        visible, so a failure part-way leaves the previous version current.  A
        partitioned table rewrites only its touched partitions.
        """
        latest = self.version()
        base = self.manifest()
        folders = dict(base["tables"])
        for name, df in tables.items():
            rel = f"{name}/{uuid.uuid4().hex}"
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}")
            folders[name] = rel
        for name, rep in (parts or {}).items():
            old = folders.get(name)
            table_schema = T.StructType([f for f in rep.rows.schema.fields if f.name != _PART])
            entry = ({"schema": table_schema.json(), "parts": {}}
                     if old is None or isinstance(old, str) else dict(old))
            live = dict(entry["parts"])
            for v in rep.touched:
                live.pop(v, None)
            rel = f"{name}/{uuid.uuid4().hex}"
            # REBALANCE on the partition key: AQE gives each partition value about one
            # task (few files per partition) and splits only oversized partitions
            (rep.rows.withColumn(_PART, rep.key.cast("string")).hint("rebalance", _PART)
             .write.mode("errorifexists").partitionBy(_PART).parquet(f"{self.root}/{rel}"))
            written = self._Path(f"{self.root}/{rel}")
            for st in (self._fs.listStatus(written) if self._fs.exists(written) else []):
                leaf = st.getPath().getName()
                if st.isDirectory() and leaf.startswith(f"{_PART}="):
                    live[self._unescape(leaf[len(_PART) + 1:])] = f"{rel}/{leaf}"
            entry["parts"] = live
            entry["schema"] = table_schema.json()
            folders[name] = entry
        merged_meta = dict(base["meta"])
        merged_meta.update(meta or {})
        version = latest + 1
        written = base.get("written", {}) | {name: version for name in [*tables, *(parts or {})]}
        doc = json.dumps({"version": version, "tables": folders, "meta": merged_meta, "written": written},
                         sort_keys=True)
        target = self._Path(f"{self.root}/{_MANIFESTS}/{version:012d}.json")
        draft = self._Path(f"{self.root}/{_MANIFESTS}/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(doc.encode("utf-8")))
        finally:
            out.close()
        self._publish(draft, target)
        return version

    def _publish(self, draft, target) -> None:
        """Give a complete manifest its number; fails if another writer took it."""
        jvm = self.spark.sparkContext._jvm
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(target), no_overwrite)
        except Exception as exc:
            raise CommitConflict(f"{target.getName()} already exists") from exc

    # -- logs --------------------------------------------------------------------
    def append(self, name: str, rows: DataFrame, run: str) -> None:
        """Add rows to a log: one Parquet dataset with a partition for each run.

        A run that is repeated replaces its own rows.  Nothing is added if the job fails.
        """
        self._write_log(rows, run, self._log_folder(name))

    def _log_folder(self, name: str) -> str:
        return f"{self.root}/{self.meta().get(f'log:{name}', name)}"

    def _write_log(self, rows: DataFrame, run: str, folder: str) -> None:
        (rows.withColumn(_PART, F.lit(run)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(folder))

    def replace_logs(self, logs: dict[str, DataFrame]) -> int:
        """Replace the rows of several logs, all at once; rows appended meanwhile are not kept.

        The new rows are written beside the old ones first, so a stop midway leaves every log as it was.
        """
        folders = {f"log:{name}": f"{name}-{uuid.uuid4().hex}" for name in logs}
        for name, rows in logs.items():
            self._write_log(rows, "rewritten", f"{self.root}/{folders[f'log:{name}']}")
        return self.commit({}, meta=folders)

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a log; none if nothing was added yet."""
        folder = self._log_folder(name)
        if not self._fs.exists(self._Path(folder)):
            return self.spark.createDataFrame([], schema)
        with_part = T.StructType([*schema.fields, T.StructField(_PART, T.StringType())])
        return self.spark.read.schema(with_part).parquet(folder).drop(_PART)

    def _unescape(self, text: str) -> str:
        jvm = self.spark.sparkContext._jvm
        return jvm.java.net.URLDecoder.decode(text, "UTF-8") if "%" in text else text
