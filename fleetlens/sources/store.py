"""The keyed serving store as a table: ``(db, hash_key, field) -> value``.

Three namespaces: 0 vehicles, 1 time buckets, 2 locations. A write sets named
fields under a key and leaves every other field and key alone; nothing is
ever deleted.

On disk the store is a folder with two layers:

* ``base/``: a full set of records (an imported export, or a compaction).
* ``log/writer=<w>/batch_id=<n>/``: the fields one writer set in one batch.

Writing a batch overwrites exactly its own ``(writer, batch_id)`` folder, so a
replayed micro-batch or a re-run merge leaves the store unchanged. Reading
takes, per ``(db, hash_key, field)``, the value written last, whichever writer
it came from. The time of a write is that of its file; the base keeps it for every
value, so that a compaction never puts an older value over a newer one.

The read is one aggregation with a map-side partial step (``max_by``), not a
join: merging new records into a large store costs one shuffle of the records
involved, and keys that are written often collapse before the shuffle.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import STORE_COLUMNS, STORE_EXPORT, STORE_RECORD
from fleetlens.session import materialize

# Text that reads as a decimal number: optional sign, digits, optional
# fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_WRITER_NAME = re.compile(r"^[A-Za-z0-9_.-]+$")

_BASE = T.StructType([*STORE_RECORD.fields, T.StructField("written_at", T.TimestampType())])
_LOG = T.StructType([*STORE_RECORD.fields, T.StructField("writer", T.StringType()), T.StructField("batch_id", T.LongType())])


def typed_value(value: Column | str) -> tuple[Column, Column]:
    """``(value_text, value_num)`` for a text value: numbers go to ``value_num``."""
    v = F.col(value) if isinstance(value, str) else value
    is_num = v.rlike(DECIMAL_NUMBER)
    num = F.when(is_num, v.try_cast("double"))
    text = F.when(~is_num | v.isNull(), v)
    return text, num


def records_from_export(export: DataFrame) -> DataFrame:
    """Export rows ``(db, hash_key, field, value)`` to typed records, exact copies once.

    Rows equal in ``(db, hash_key, field)`` are copies of one record; the
    greatest value is kept, so the result is deterministic either way.
    """
    once = export.groupBy("db", "hash_key", "field").agg(F.max("value").alias("value"))
    text, num = typed_value("value")
    return once.select(
        F.col("db").cast("int").alias("db"), "hash_key", "field",
        text.alias("value_text"), num.alias("value_num"),
    )


def records(db: int, key: Column | str, fields: dict[str, Column | str], rows: DataFrame) -> DataFrame:
    """Unpivot metric columns into store records under namespace ``db``.

    ``fields`` maps a field name to a column: string columns become
    ``value_text``, numeric ones ``value_num``.
    """
    k = F.col(key) if isinstance(key, str) else key
    types = dict((f.name, f.dataType.simpleString()) for f in rows.schema.fields)
    entries = []
    for name, col in fields.items():
        c = F.col(col) if isinstance(col, str) else col
        is_text = isinstance(col, str) and types.get(col) == "string"
        entries.append(
            F.struct(
                F.lit(name).alias("field"),
                (c.cast("string") if is_text else F.lit(None).cast("string")).alias("value_text"),
                (F.lit(None).cast("double") if is_text else c.cast("double")).alias("value_num"),
            )
        )
    exploded = rows.select(k.alias("hash_key"), F.explode(F.array(*entries)).alias("e"))
    return exploded.select(
        F.lit(db).cast("int").alias("db"), "hash_key", "e.field", "e.value_text", "e.value_num"
    )


class KeyedStore:
    """A keyed store kept as versioned base layers plus a log of batch writes under ``root``.

    Layout::

        base/v=<k>/                      full records as of version k
        marks/v=<k>.json                 per writer, the last batch folded into base k
        log/writer=<w>/batch_id=<n>/     fields writer w set in its batch n

    A version counts once its marks are written. Reads take the newest
    version's base plus the folders of the log batches after its marks, so the files of
    folded batches are never listed or read again.
    Compaction folds the log into a new version and deletes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        jpath, fs = self._fs_path(path)
        return fs.exists(jpath)

    def versions(self) -> list[int]:
        """Complete base versions, oldest first."""
        jpath, fs = self._fs_path(f"{self.root}/marks")
        if not fs.exists(jpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(jpath)]
        return sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json") and n[2:-5].isdigit())

    def _marks(self, version: int | None) -> dict[str, int]:
        # A few bytes of metadata per version, read and written by the driver
        # through the cluster's filesystem rather than as a Spark job.
        if version is None:
            return {}
        jpath, fs = self._fs_path(f"{self.root}/marks/v={version}.json")
        stream = fs.open(jpath)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return {w: int(n) for w, n in json.loads(text).items()}

    def _write_version(self, recs: DataFrame, marks: dict[str, int]) -> int:
        done = self.versions()
        version = (done[-1] + 1) if done else 0
        written = "written_at" if "written_at" in recs.columns else F.lit(None).cast("timestamp").alias("written_at")
        recs.select(*STORE_COLUMNS, written).write.mode("overwrite").parquet(f"{self.root}/base/v={version}")
        jpath, fs = self._fs_path(f"{self.root}/marks/v={version}.json")
        out = fs.create(jpath, True)
        try:
            out.write(bytearray(json.dumps(marks, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        return version

    def write_base(self, recs: DataFrame) -> None:
        """Make ``recs`` (typed records) the base; log batches written so far still apply over it."""
        done = self.versions()
        self._write_version(recs, self._marks(done[-1] if done else None))

    def import_export(self, export: DataFrame) -> None:
        """Load an export of ``(db, hash_key, field, value)`` rows as the base layer."""
        self.write_base(records_from_export(export))

    def write_batch(self, recs: DataFrame, writer: str, batch_id: int) -> None:
        """Set the fields in ``recs`` as ``writer``'s batch ``batch_id``; idempotent on replay."""
        if not _WRITER_NAME.match(writer):
            raise ValueError(f"writer name must match {_WRITER_NAME.pattern}: {writer!r}")
        path = f"{self.log_path}/writer={writer}/batch_id={int(batch_id)}"
        recs.select(*STORE_COLUMNS).write.mode("overwrite").parquet(path)

    def _names(self, path: str) -> list[str]:
        jpath, fs = self._fs_path(path)
        return [st.getPath().getName() for st in fs.listStatus(jpath)] if fs.exists(jpath) else []

    def _batches(self) -> dict[str, list[int]]:
        """Numbers of the batches in the log, by writer."""
        writers = [n[len("writer="):] for n in self._names(self.log_path) if n.startswith("writer=")]
        return {
            w: [int(n[len("batch_id="):]) for n in self._names(f"{self.log_path}/writer={w}") if n.startswith("batch_id=")]
            for w in writers
        }

    def _writes(self, batches: dict[str, list[int]]) -> DataFrame:
        """The newest base and the given log batches that it doesn't hold yet, each value with the time of its write."""
        done = self.versions()
        version = done[-1] if done else None
        marks = self._marks(version)
        no_time = F.timestamp_seconds(F.lit(0))
        if version is None:
            base = self.spark.createDataFrame([], _BASE)
        else:
            base = self.spark.read.schema(_BASE).parquet(f"{self.root}/base/v={version}")
        writes = base.select(
            *STORE_COLUMNS, F.struct(F.coalesce("written_at", no_time).alias("at"), F.lit(-1).cast("long").alias("batch_id"), F.lit("").alias("writer")).alias("write")
        )
        paths = [f"{self.log_path}/writer={w}/batch_id={n}" for w, numbers in batches.items() for n in numbers if n > marks.get(w, -1)]
        if not paths:
            return writes
        log = self.spark.read.schema(_LOG).option("basePath", self.log_path).parquet(*paths)
        return writes.unionByName(
            log.select(*STORE_COLUMNS, F.struct(F.col("_metadata.file_modification_time").alias("at"), "batch_id", "writer").alias("write"))
        )

    @staticmethod
    def _latest(writes: DataFrame) -> DataFrame:
        latest = writes.groupBy("db", "hash_key", "field").agg(
            F.max_by(F.struct("value_text", "value_num", F.col("write.at").alias("written_at")), "write").alias("v")
        )
        return latest.select("db", "hash_key", "field", "v.*")

    def read(self) -> DataFrame:
        """Current records: one row per ``(db, hash_key, field)``, the last write wins."""
        return self._latest(self._writes(self._batches())).drop("written_at")

    def compact(self) -> int:
        """Fold the log into a new base version; returns the version.

        Each writer's newest batch stays in the log: it is the only one a
        restarted stream can replay and rewrite, so folding it could race with
        that rewrite. Run compactions one at a time, e.g. from a scheduler;
        writers may keep writing meanwhile.
        """
        done = self.versions()
        marks = self._marks(done[-1] if done else None)
        older = {w: sorted(numbers)[:-1] for w, numbers in self._batches().items()}
        upto = {w: max([marks.get(w, -1), *numbers]) for w, numbers in older.items()}
        return self._write_version(self._latest(self._writes(older)), {**marks, **upto})


def current_writes(writes: DataFrame) -> DataFrame:
    """Per ``(db, hash_key, field)`` the write with the greatest ``write_seq``, its value as written."""
    latest = writes.groupBy("db", "hash_key", "field").agg(F.max(F.struct("write_seq", "value")).alias("w"))
    return latest.select("db", "hash_key", "field", "w.value", "w.write_seq")


def compact_writes(writes: DataFrame, path: str) -> DataFrame:
    """Fold a log of writes into a new base version at ``path`` and return it, once both read the same.

    The base keeps the ``write_seq`` of each value. A later read is :func:`current_writes` of the base and
    the writes after its greatest ``write_seq``, so it needs none of the folded ones.
    """
    before = current_writes(writes)
    base = materialize(before, path)
    after = current_writes(base)
    if not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()):
        raise RuntimeError(f"the compacted store at {path} doesn't read like its log")
    return base


def audit_store(stored: DataFrame, truth: DataFrame, fields: dict[int, list[str]], tolerance: float = 1e-6) -> DataFrame:
    """Every value of the store that disagrees with ``truth``, one row per ``(db, hash_key, field)`` at fault.

    ``stored`` holds values as text, ``truth`` typed records; neither repeats a key. Only the named ``fields`` of
    each namespace are compared. ``finding`` is "missing" when the store lacks the value, "surplus" when
    the truth does, and "wrong" when they disagree. Texts must be equal. A number must be written as a decimal number, at most
    ``tolerance`` times the true value away from it, and NaN as "NaN".
    """
    key = ["db", "hash_key", "field"]
    checked = reduce(lambda a, b: a | b, [(F.col("db") == db) & F.col("field").isin(names) for db, names in fields.items()])
    stored = stored.where(checked).select(*key, F.col("value").alias("stored_value"), F.lit(True).alias("in_store"))
    truth = truth.where(checked).select(
        *key, F.col("value_text").alias("true_text"), F.col("value_num").alias("true_num"), F.lit(True).alias("in_truth")
    )
    written, true = F.trim("stored_value"), F.col("true_num")
    number = F.when(written.rlike(DECIMAL_NUMBER), written.try_cast("double"))
    near = (number == true) | ((F.abs(number - true) <= F.abs(true) * tolerance) & (F.abs(true) < float("inf")))
    agrees = (
        F.when(F.col("true_text").isNotNull(), F.col("stored_value") == F.col("true_text"))
        .when(F.isnan(true), F.col("stored_value") == "NaN")
        .otherwise(near)
    )
    finding = (
        F.when(F.col("in_store").isNull(), "missing")
        .when(F.col("in_truth").isNull(), "surplus")
        .when(~F.coalesce(agrees, F.lit(False)), "wrong")
    )
    both = stored.join(truth, key, "full").withColumn("finding", finding).where("finding IS NOT NULL")
    return both.select(*key, "finding", "stored_value", "true_text", "true_num")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a store export ``(db, hash_key, field, value)``."""
    return spark.read.schema(STORE_EXPORT).parquet(path)


def push_to_external(recs: DataFrame, connect, batch_size: int = 500) -> None:
    """Write store records to an external key-value store from the executors.

    ``connect(db)`` must return a client with ``hset(key, mapping=dict)``,
    the shape of a Redis hash client, opened on each executor and closed there if it
    has a ``close``. Records are
    grouped per key inside each partition and sent as one ``hset`` per key,
    at most ``batch_size`` fields at a time; nothing passes through the
    driver. Numbers are sent as their text, like the store's export format.
    The write sets the given fields and leaves the others, so repeating it
    (a replayed micro-batch) is harmless.
    """
    text = F.coalesce("value_text", F.col("value_num").cast("string"))
    grouped = recs.where(text.isNotNull()).groupBy("db", "hash_key").agg(F.collect_list(F.struct("field", text.alias("value"))).alias("fields"))

    def send(rows):
        clients = {}
        try:
            for row in rows:
                if row.db not in clients:
                    clients[row.db] = connect(row.db)
                for at in range(0, len(row.fields), batch_size):
                    clients[row.db].hset(row.hash_key, mapping=dict(row.fields[at : at + batch_size]))
        finally:
            for client in clients.values():
                getattr(client, "close", lambda: None)()

    grouped.foreachPartition(send)


class ExternalStore:
    """An external key-value store with the ``write_batch`` of :class:`KeyedStore`, for jobs that keep one up to date.

    ``connect`` is that of :func:`push_to_external`. A replayed batch sets the same fields to the same values again.
    """

    def __init__(self, connect):
        self.connect = connect

    def write_batch(self, recs: DataFrame, writer: str, batch_id: int) -> None:
        push_to_external(recs, self.connect)
