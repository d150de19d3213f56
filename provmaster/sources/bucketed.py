"""Keyed tables in hash buckets, of which an upsert rewrites only those it touches.

Every upsert writes the touched buckets' rows to new folders and then commits a manifest: a
small file naming the folder of each bucket. Readers follow the newest manifest, so they see an
upsert whole or not at all. A version that is written again, as when a stream repeats a batch
after a stop, starts from the version before it and replaces the earlier attempt, so nothing is
lost or counted twice.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provmaster.session import remove_output_dir

_BUCKET = "_bucket"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


class BucketedTable:
    """A table under `root`; rows with equal `keys` lie in one of its `buckets`."""

    _written: dict[str, set[str]] = {}  # per root, folders written in this run and still there

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 buckets: int = 32):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.buckets = list(keys), buckets
        self._own = self._written.setdefault(self.root, set())

    def _files(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _manifests(self, before: int | None = None) -> list[str]:
        """Names of committed manifests, the last attempt of each version, oldest first."""
        folder, fs = self._files(f"{self.root}/manifests")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        last = {name.split("-")[0]: name for name in sorted(n for n in names if n.endswith(".json"))}
        return [name for version, name in last.items() if before is None or int(version) < before]

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Each filled bucket's folder in the newest version (older than `before` if given)."""
        names = self._manifests(before)
        if not names:
            return {}
        path, fs = self._files(f"{self.root}/manifests/{names[-1]}")
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return {int(bucket): folder for bucket, folder in json.loads(text).items()}

    def _commit(self, version: int, folders: dict[int, str]) -> None:
        name = f"{version:012d}-{time.time_ns():020d}"
        draft, fs = self._files(f"{self.root}/manifests/{name}.draft")
        stream = fs.create(draft)
        stream.writeBytes(json.dumps(folders))
        stream.close()
        if not fs.rename(draft, self._files(f"{self.root}/manifests/{name}.json")[0]):
            raise RuntimeError(f"version {version} of {self.root} could not be committed")

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Looking up files recursively keeps the bucket out of the columns.
        return (self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(*[f"{self.root}/{folder}" for folder in folders]))

    def read(self, before: int | None = None) -> DataFrame:
        """The newest version (older than `before` if given); empty if there is none."""
        return self._rows(list(self.folders(before).values()))

    def upsert(self, batch: DataFrame, version: int, merge: Merge) -> None:
        """Write `version`: the one before it with `batch` merged into the buckets it touches.

        `merge` gets the old rows of those buckets and the batch, and returns their new rows.
        `batch` is read more than once. Folders that neither this version nor the one before it
        uses are removed if they were written in this run, as by a stream before it was restarted.
        """
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = [row[0] for row in batch.select(bucket).distinct().collect()]
        old = self.folders(before=version)
        merged = merge(self._rows([old[b] for b in touched if b in old]), batch)
        data = f"data/{uuid.uuid4().hex}"
        (merged.select(*self.schema.fieldNames(), bucket.alias(_BUCKET)).repartition(_BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.root}/{data}"))
        folder, fs = self._files(f"{self.root}/{data}")
        names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        filled = {int(name.split("=")[1]): f"{data}/{name}" for name in names}
        new = {b: folder for b, folder in old.items() if b not in touched} | filled
        self._commit(version, new)
        self._own |= set(filled.values())
        for unused in self._own - set(old.values()) - set(new.values()):
            remove_output_dir(self.spark, f"{self.root}/{unused}")
            self._own.discard(unused)


def replace_keys(keys: Sequence[str]) -> Merge:
    """A merge in which the batch's rows take the place of all old rows with their keys."""
    def merge(old: DataFrame, batch: DataFrame) -> DataFrame:
        return old.join(batch.select(*keys).distinct(), list(keys), "left_anti").unionByName(
            batch.select(*old.columns))

    return merge
