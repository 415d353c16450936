"""Storage of a warehouse folder on any Hadoop file system.

Layout under the warehouse root:

* ``raw/<table>/load=<attempt>/`` -- rows appended by one load attempt.  A
  segment becomes part of its table only once ``raw/commits/<attempt>``
  exists; the marker is written last, after all segments of the attempt, so
  the tables of one load appear together or not at all.  Catalog views compare
  the two folders at each query, so they show later loads without being
  published again.  ``load=none`` holds an empty file that fixes a table's types.
* ``tables/<name>/v-<n>/`` -- numbered snapshots of a published table.  The
  current snapshot is the highest number whose write finished (Spark's
  ``_SUCCESS`` marker).  Replacing a table writes the next number; a stop
  while writing leaves the previous snapshot current.
* ``tables/<name>/m-<n>/month=<first day>/`` -- the months that change ``n`` of a
  table stored by month wrote.  ``tables/<name>/months/<n>``, written last, names
  the folder of every month, so unchanged months stay where they are.

Raw tables may sit on top of a read-only base folder holding one Parquet table
per name; appends never touch it.  Nothing is ever deleted: old snapshots and
unfinished segments stay where they are until the owner prunes them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from emporium.sources.tables import conform_types

UNLOADED = "none"
BASE = "base"
_SNAPSHOT = re.compile(r"^v-(\d{9})$")
_NUMBERED = re.compile(r"^(?:[vm]-)?(\d{9})$")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.catalog_prefix = catalog_prefix
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers ---------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def children(self, p: str) -> list[str]:
        """Names in a folder; none if it is missing."""
        if not self._exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def _write_marker(self, p: str, payload: dict) -> None:
        """Create a small file atomically: write a hidden temporary name, then rename."""
        fs = self._fs(p)
        tmp = self._path(f"{p.rsplit('/', 1)[0]}/._tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        out.write(bytearray(json.dumps(payload).encode()))
        out.close()
        if not fs.rename(tmp, self._path(p)) and not fs.exists(self._path(p)):
            raise OSError(f"could not publish marker {p}")

    # -- raw, append-only tables ----------------------------------------------
    def _committed_attempts(self) -> set[str]:
        return {n for n in self.children(f"{self.root}/raw/commits") if not n.startswith(".")} - {UNLOADED}

    def raw_paths(self, table: str) -> list[str]:
        attempts = self._committed_attempts()
        segs = [n for n in self.children(f"{self.root}/raw/{table}")
                if n.startswith("load=") and n[5:] in attempts]
        return [f"{self.root}/raw/{table}/{n}" for n in sorted(segs)]

    def raw_loads(self, table: str) -> list[str]:
        """Names of what a raw table consists of: the base table (if any) and the committed segments."""
        base = [BASE] if self.base and self._exists(f"{self.base}/{table}.parquet") else []
        return base + [p.rsplit("/", 1)[1] for p in self.raw_paths(table)]

    def read_raw(self, table: str, schema: T.StructType, loads: Collection[str] | None = None) -> DataFrame:
        """Base rows (if any) plus every committed segment, or only the named ``loads``, typed by ``schema``."""
        loads = self.raw_loads(table) if loads is None else loads
        parts = []
        if BASE in loads:
            parts.append(conform_types(self.spark.read.parquet(f"{self.base}/{table}.parquet"), schema))
        paths = [f"{self.root}/raw/{table}/{load}" for load in loads if load != BASE]
        if paths:
            parts.append(conform_types(self.spark.read.schema(schema).parquet(*paths), schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def new_attempt(self, label: str) -> str:
        safe = re.sub(r"[^A-Za-z0-9_.-]", "_", label)[:80]
        return f"{safe}-{uuid.uuid4().hex[:12]}"

    def segment_path(self, table: str, attempt: str) -> str:
        return f"{self.root}/raw/{table}/load={attempt}"

    def write_segment(self, table: str, attempt: str, rows: DataFrame) -> int:
        """Write an attempt's rows for ``table`` (not yet visible); return the rows written."""
        path = self.segment_path(table, attempt)
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path).count()

    def commit(self, attempt: str, summary: dict) -> None:
        """Make every segment of ``attempt`` visible at once."""
        self._write_marker(f"{self.root}/raw/commits/{attempt}", {"load": attempt, **summary})

    # -- published tables -------------------------------------------------------
    def _snapshots(self, name: str) -> list[int]:
        base = f"{self.root}/tables/{name}"
        done = []
        for n in self.children(base):
            m = _SNAPSHOT.match(n)
            if m and self._exists(f"{base}/{n}/_SUCCESS"):
                done.append(int(m.group(1)))
        return sorted(done)

    def has_table(self, name: str) -> bool:
        return bool(self._snapshots(name)) or self.month_state(name) is not None

    def _next_number(self, name: str) -> int:
        base = f"{self.root}/tables/{name}"
        names = [*self.children(base), *self.children(f"{base}/months")]
        return 1 + max((int(m.group(1)) for n in names if (m := _NUMBERED.match(n))), default=0)

    def table_path(self, name: str) -> str:
        snaps = self._snapshots(name)
        if not snaps:
            raise KeyError(f"table {name} has not been published")
        return f"{self.root}/tables/{name}/v-{snaps[-1]:09d}"

    def read_table(self, name: str) -> DataFrame:
        state = self.month_state(name)
        return self.read_months(name, state) if state else self.spark.read.parquet(self.table_path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``name`` with ``df``: write the next snapshot, then read it back.

        Readers see the old snapshot until the new one is complete.  Reading
        back cuts the lineage, so later steps never recompute the inputs.
        """
        path = f"{self.root}/tables/{name}/v-{self._next_number(name):09d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # -- tables stored by month ---------------------------------------------------
    def month_state(self, name: str) -> dict | None:
        """What the last change of a table stored by month left; None for other tables.

        ``months`` maps each month to its folder, ``loads`` lists the loads that
        the table holds, and ``schema`` is its schema.
        """
        base = f"{self.root}/tables/{name}"
        done = sorted(n for n in self.children(f"{base}/months") if _NUMBERED.match(n))
        snapshots = self._snapshots(name)
        if not done or (snapshots and snapshots[-1] > int(done[-1])):
            return None
        return json.loads(self.spark.read.text(f"{base}/months/{done[-1]}", wholetext=True).first()[0])

    def read_months(self, name: str, state: dict, months: Collection[str] | None = None) -> DataFrame:
        """Rows of a table stored by month, from the folders of ``months`` alone if given."""
        schema = T.StructType.fromJson(state["schema"])
        folders = [f"{self.root}/tables/{name}/{folder}" for month, folder in sorted(state["months"].items())
                   if months is None or month in months]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write_months(self, name: str, rows: DataFrame, month: Column, replaced: Collection[str] | None = None,
                     loads: Sequence[str] = (), kept: DataFrame | None = None, **notes) -> DataFrame:
        """Put ``rows`` in place of the ``replaced`` months (of the whole table, if None) and read the table back.

        ``kept`` holds further rows of these months that lie together by month
        already, as those read from the table do; they are written as they lie.

        ``month`` gives the month of a row as text.  Months that are not replaced
        keep their files.  Readers see all new months at once.  ``loads`` are added
        to those the table holds; ``notes`` are kept with the change.
        """
        base, number = f"{self.root}/tables/{name}", self._next_number(name)
        state = (self.month_state(name) if replaced is not None else None) or {"months": {}, "loads": []}
        months = {m: folder for m, folder in state["months"].items() if m not in (replaced or ())}
        if replaced is None or replaced:
            # Rebalancing gathers a month in few files and splits one that is too large for a task.
            gathered = rows.withColumn("month", month).hint("rebalance", "month")
            if kept is not None:
                gathered = gathered.unionByName(kept.withColumn("month", month))
            gathered.write.mode("errorifexists").partitionBy("month").parquet(f"{base}/m-{number:09d}")
            months |= {n[6:]: f"m-{number:09d}/{n}" for n in self.children(f"{base}/m-{number:09d}") if n.startswith("month=")}
        state = {"months": months, "loads": [*state["loads"], *loads], "schema": json.loads(rows.schema.json()), **notes}
        self._fs(base).mkdirs(self._path(f"{base}/months"))
        self._write_marker(f"{base}/months/{number:09d}", state)
        return self.read_months(name, state)

    # -- catalog ----------------------------------------------------------------
    def database(self, layer: str) -> str:
        """Create the layer's catalog database if absent (its folder inside the warehouse).

        A database of that name that belongs to another warehouse is refused, so
        two warehouses in one catalog need different prefixes.
        """
        db = f"{self.catalog_prefix}{layer}"
        place = f"{self.root}/catalog/{db}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{place}'")
        found = self.spark.catalog.getDatabase(db).locationUri
        if self._path(found).toUri().getPath() != self._path(place).toUri().getPath():
            raise ValueError(f"database {db} belongs to another warehouse ({found}); choose another catalog_prefix")
        return db

    def register_table(self, layer: str, name: str) -> str:
        """Point ``<prefix><layer>.<name>`` in the catalog at the table's current files."""
        db = self.database(layer)
        qualified = f"`{db}`.`{name}`"
        state = self.month_state(name)
        if state and state["months"]:
            # One scan over the months' folders; replacing the view switches all of them at once.
            folders = ",".join(sorted(state["months"].values()))
            if self.spark.catalog.tableExists(f"{db}.{name}") and self.spark.catalog.getTable(f"{db}.{name}").tableType != "VIEW":
                self.spark.sql(f"DROP TABLE {qualified}")  # it only pointed at the files, which stay
            return self.register_view(layer, name, f"SELECT * FROM parquet.`{self.root}/tables/{name}/{{{folders}}}`")
        path = self.table_path(name)
        if self.spark.catalog.tableExists(f"{db}.{name}"):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.catalog.createTable(f"{db}.{name}", path=path, source="parquet")
        return f"{db}.{name}"

    def register_raw(self, table: str, schema: T.StructType) -> str:
        """Create a lasting catalog view of a raw table, if absent, whose types are those of ``schema``.

        The view reads the base table and the segments of all loads committed by
        the time of a query, in any session.  Before the first load it is empty.
        """
        db, place = self.database("raw"), f"{self.root}/raw"
        if self.spark.catalog.tableExists(f"{db}.{table}"):
            return f"{db}.{table}"
        if not self._exists(f"{place}/{table}/load={UNLOADED}/_SUCCESS"):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{place}/{table}/load={UNLOADED}")
        if not self._exists(f"{place}/commits/{UNLOADED}"):
            self._write_marker(f"{place}/commits/{UNLOADED}", {"load": UNLOADED})
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        body = (f"SELECT {columns} FROM parquet.`{place}/{table}` "
                f"WHERE CAST(load AS string) IN (SELECT load FROM json.`{place}/commits`)")
        if self.base and self._exists(f"{self.base}/{table}.parquet"):
            body = f"SELECT {columns} FROM parquet.`{self.base}/{table}.parquet` UNION ALL {body}"
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS `{db}`.`{table}` AS {body}")
        return f"{db}.{table}"

    def register_view(self, layer: str, name: str, query: str) -> str:
        """Create a lasting catalog view from an SQL query, replacing one of that name."""
        db = self.database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {query}")
        return f"{db}.{name}"


def warehouse_in_checkpoint_folder(spark: SparkSession, base: str | None = None,
                                   label: str = "warehouse") -> Warehouse:
    """A new, empty warehouse under the cluster's shared checkpoint folder.

    Used when a job is run without a named warehouse location; the raw tables
    start from ``base`` (read-only) if given.
    """
    from emporium.session import checkpoint_root
    setting = spark.conf.get("emporium.warehouse.dir", None)
    parent = setting.rstrip("/") if setting else checkpoint_root(spark)
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    return Warehouse(spark, f"{parent}/emporium-{name}", base=base, catalog_prefix=name.replace("-", "_") + "_")
