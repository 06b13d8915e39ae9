"""A stored table with a primary key, into which changes are merged by rewriting only the part that they touch.

Rows lie in buckets by a hash of their key. A version of the table is a small list that says in which folder each bucket's
current files are. A change writes new files for the buckets it touches and then a new list, so readers always see one
whole version, an interrupted change leaves the table as it was, and earlier versions can still be read.

    changes=N/          rows that version N inserted or replaced
    data=N/bucket=B/    whole buckets that version N rewrote
    version=N.json      for each bucket, the N of its current files
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.session import child_names, delete_folder, read_text, write_text


class KeyedTable:
    """The table in the folder ``path``, which is made with the first change.

    ``schema`` lists all columns and ``key`` those of the primary key, in which NULL is a value like others. ``buckets``
    counts for a new table only. One task rewrites a bucket, so take about one for each gigabyte expected. Rows are dealt
    into buckets by a hash of the key, or of the columns ``by`` of it, and can then be found by those; or ``place``, a whole
    number made from columns of the key, says which bucket a row is in. Only one writer may change a table at a time. What this object has written and no longer needs, it deletes itself; folders
    that earlier runs left are never touched.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], buckets: int = 16,
                 by: list[str] | None = None, place: Column | None = None) -> None:
        self.spark, self.path, self.key, self.buckets, self.by = spark, path.rstrip("/"), key, buckets, by or key
        self.place = place
        self.schema = T.StructType.fromDDL(schema)
        self.values = [name for name in self.schema.names if name not in key]
        self._made: dict[int, dict[str, int]] = {}
        self._written: set[int] = set()

    def _numbers(self, begin: str) -> list[int]:
        return sorted(int(name.removeprefix(begin).removesuffix(".json"))
                      for name in child_names(self.spark, self.path) if name.startswith(begin))

    def version(self, before: int | None = None) -> int | None:
        """Number of the newest version, or of the newest one below ``before``."""
        return max((n for n in self._numbers("version=") if before is None or n < before), default=None)

    def _places(self, version: int | None) -> dict[str, int]:
        if version is None:
            return {}
        stored = json.loads(read_text(self.spark, f"{self.path}/version={version}.json"))
        self.buckets = stored["buckets"]
        return stored["places"]

    def bucket(self) -> Column:
        hashed = F.pmod(F.xxhash64(*self.by), F.lit(self.buckets))
        return (hashed if self.place is None else self.place).cast("long")

    def _touched(self, rows: DataFrame) -> set[str]:
        return {str(b) for b, in rows.select(self.bucket()).distinct().collect()}  # at most one row per bucket

    def _files(self, places: dict[str, int]) -> DataFrame:
        paths = [f"{self.path}/data={n}/bucket={b}" for b, n in places.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """All rows of the newest version (below ``before``), or only the buckets that could hold the keys in ``near``."""
        places = self._places(self.version(before))
        if near is not None and places:
            touched = self._touched(near)
            places = {b: n for b, n in places.items() if b in touched}
        return self._files(places)

    def matching(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Stored rows of the newest version (below ``before``) with the same keys as ``rows``."""
        keys = rows.select(*[F.col(k).alias(f"_{k}") for k in self.key])
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.key))
        return self.read(before, near=rows).join(keys, same, "left_semi")

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Insert ``rows``, one per key, or put them in the place of those with the same key. Returns them as stored, to be
        read before the next change but one.

        ``version`` numbers the change. A change that is repeated under its number starts again from the version before
        and ends in the same table, which makes retried stream batches harmless. By default, the next free number is used.
        """
        if version is None:
            version = 1 + max([-1, *self._numbers("version="), *self._numbers("data="), *self._numbers("changes=")])
        before = self.version(version)
        places = self._places(before)
        if not places:
            self._write(rows, version)
            written = child_names(self.spark, f"{self.path}/data={version}")
            places = {name.removeprefix("bucket="): version for name in written if name.startswith("bucket=")}
            if places:
                self._publish(before, version, places)
            return self._files(places)
        changes = f"{self.path}/changes={version}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(changes)
        changed = self.spark.read.schema(self.schema).parquet(changes)
        touched = self._touched(changed)
        if touched:
            old = self._files({b: n for b, n in places.items() if b in touched})
            both = old.withColumn("_new", F.lit(False)).union(changed.withColumn("_new", F.lit(True)))
            newest = both.groupBy(*self.key).agg(F.max_by(F.struct(*self.values), "_new").alias("_v"))
            self._write(newest.select(*self.key, "_v.*"), version)
            self._publish(before, version, places | dict.fromkeys(touched, version))
        return changed

    def _write(self, rows: DataFrame, version: int) -> None:
        """Write all rows of some buckets."""
        (rows.select(*self.schema.names, self.bucket().alias("bucket")).repartition(self.buckets, "bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{self.path}/data={version}"))

    def merge(self, rows: DataFrame, order: str) -> DataFrame:
        """Upsert those of ``rows`` that are newer, by the column ``order``, than all others of their key and than the
        stored row. Older rows that arrive late change nothing, nor do rows that are merged again. Returns what changed."""
        stored = self.read(near=rows)
        values = [order, "_stored", *(name for name in self.values if name != order)]
        both = (stored.withColumns({name: F.lit(None).cast(self.schema[name].dataType) for name in self.values if name != order})
                .withColumn("_stored", F.lit(True)).unionByName(rows.select(*self.schema.names).withColumn("_stored", F.lit(False))))
        newest = both.groupBy(*self.key).agg(F.max(F.struct(*values)).alias("_v")).select(*self.key, "_v.*")
        return self.upsert(newest.filter("not _stored"))

    def _publish(self, before: int | None, version: int, places: dict[str, int]) -> None:
        """Make the version current. Then delete what this object wrote and neither this version nor the one before, from
        which it could be repeated, needs."""
        write_text(self.spark, f"{self.path}/version={version}.json", json.dumps({"buckets": self.buckets, "places": places}))
        self._made[version] = places
        self._written.add(version)
        needed = {*places.items(), *self._made.get(before, {}).items()}
        for old in [n for n in self._made if before is not None and n < before]:
            for bucket, n in self._made.pop(old).items():
                if n in self._written and (bucket, n) not in needed:
                    delete_folder(self.spark, f"{self.path}/data={n}/bucket={bucket}")
            delete_folder(self.spark, f"{self.path}/changes={old}")
            delete_folder(self.spark, f"{self.path}/version={old}.json")
