"""Versioned result tables with atomic replace, append and upsert on a plain file system.

Each write goes to a new subfolder and is committed only once the table's manifest lists it, so a failed job leaves the
previous data readable. Retrying a write with the same version number, as a restarted stream does for its last batch,
supersedes the earlier attempt. The manifest is a small JSON file whose ``current`` list tells external tools which
folders to read. This module never deletes data: ``superseded`` lists the folders that a retention policy may remove.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    lit,
    max_by,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from quintet.sources import files
from quintet.sources.tables import create_inline_table

# Write kinds: a full snapshot, all upserts since the last snapshot compacted, a single upsert, or appended rows.
FULL = "full"
MERGED = "merged"
UPSERTED = "upserted"
APPENDED = "appended"
MANIFEST_FILE = "_manifest.json"
COMPACTION_THRESHOLD = 0.1
PART = "_part"
N_PARTS = 1 << 16
PARTS_TOGETHER = 16


class Write(NamedTuple):
    """A completed write. It supersedes all earlier writes from version ``since`` onward."""

    version: int
    attempt: int
    since: int
    kind: str

    @classmethod
    def of(cls, folder: str) -> "Write":
        *numeric_fields, kind = folder.split(".")
        return cls(*map(int, numeric_fields), kind)

    @property
    def folder(self) -> str:
        return f"{self.version:010d}.{self.attempt}.{self.since}.{self.kind}"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table that supports a single writer at a time.

    ``key`` lists the non-null columns that ``upsert`` matches on. If ``schema`` is set, a table with no writes reads as
    empty. Appends and upserts write only their own rows and are compacted after ``compact_after`` writes to keep reads
    fast; upserts trigger a full rewrite only once they reach a tenth of the base snapshot's size. Rows are clustered by
    a hash bucket of ``cluster_by``, so looking up a few values reads only a few pages.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    compact_after: int = 16
    cluster_by: str | None = None

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them read back from storage."""
        return self._load([self._write(rows, FULL, version, since=0)], rows.schema)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` and return them read back from storage. Folders with similar version spans are compacted."""
        new_write, tier_span = self._write(rows, APPENDED, version), self.compact_after
        while tier_span <= self.compact_after * new_write.version:
            newest_first = reversed(self._current(new_write.version))
            tier_writes = list(
                takewhile(
                    lambda w: w.kind == APPENDED
                    and w.version - w.since + 1 < tier_span,
                    newest_first,
                )
            )
            if len(tier_writes) >= self.compact_after:
                self._write(
                    self._load(tier_writes, rows.schema),
                    APPENDED,
                    new_write.version,
                    tier_writes[-1].since,
                )
            tier_span *= max(2, self.compact_after)
        return self._load([new_write], rows.schema)

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them read back from storage."""
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be upserted into.")
        new_write = self._write(rows, UPSERTED, version)
        base, *deltas = self._current(new_write.version)
        if len(deltas) >= self.compact_after:
            if base.kind == FULL and sum(
                map(self._size, deltas)
            ) < COMPACTION_THRESHOLD * self._size(base):
                self._write(
                    self._newest(deltas), MERGED, new_write.version, deltas[0].since
                )
            else:
                self._write(
                    self.read(new_write.version), FULL, new_write.version, since=0
                )
        return self._load([new_write], rows.schema)

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``near`` is given, buckets with none of its ``cluster_by`` values may be skipped. This requires ``schema``.
        """
        writes = self._current(version)
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"No complete table in {self.path}.")
            return self.empty()
        bucket_filter = None if near is None else self._parts_of(near)
        if all(write.kind == APPENDED for write in writes[1:]):
            return self._load(writes, self.schema, bucket_filter)
        if not self.key:
            raise ValueError(
                f"{self.path} was upserted into, so it needs its key to be read."
            )
        base_df = self._load(writes[:1], self.schema, bucket_filter)
        unchanged_df = base_df.join(
            self._load(writes[1:], base_df.schema, bucket_filter),
            list(self.key),
            "left_anti",
        )
        return unchanged_df.select(base_df.columns).unionByName(
            self._newest(writes[1:], bucket_filter)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_inline_table(self.spark, [], self.schema)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return max((write.version for write in self._recent()), default=-1)

    def folders(self) -> list[str]:
        """Return the folders that make up the latest version."""
        return [f"{self.path}/{write.folder}" for write in self._current(None)]

    def superseded(self) -> list[str]:
        """Return the folders that are not referenced by either of the last two versions."""
        referenced_writes = self._recent()
        return [
            f"{self.path}/{write.folder}"
            for write in self._listed()
            if write not in referenced_writes
        ]

    def _write(
        self, rows: DataFrame, kind: str, version: int | None, since: int | None = None
    ) -> Write:
        writes = self._recent()
        latest = max((write.version for write in writes), default=-1)
        version = latest + 1 if version is None else version
        attempt = max(
            (write.attempt + 1 for write in writes if write.version == version),
            default=0,
        )
        write = Write(version, attempt, version if since is None else since, kind)
        while files.exists(self.spark, f"{self.path}/{write.folder}"):
            write = write._replace(attempt=write.attempt + 1)
        if self.cluster_by:
            rows = rows.withColumn(PART, self._part()).repartition(
                floor(col(PART) / PARTS_TOGETHER)
            )
            rows = rows.sortWithinPartitions(PART)
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        rows.write.save(f"{self.path}/{write.folder}", self.format, **options)

        versions = {
            "current": max(version, latest),
            "previous": max(version, latest) - 1,
        }
        manifest = {
            name: [w.folder for w in _get_writes_for_version(number, [*writes, write])]
            for name, number in versions.items()
        }
        files.write_text_atomically(
            self.spark, f"{self.path}/{MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        return write

    def _load(
        self,
        writes: list[Write],
        schema: StructType | str | None,
        bucket_filter: Column | None = None,
    ) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{write.folder}") for write in writes]
        schema = schema if bucket_filter is None else f"{self.schema}, {PART} int"
        df = self.spark.read.load(paths, self.format, schema, **self.options)
        return (df if bucket_filter is None else df.filter(bucket_filter)).drop(PART)

    def _recent(self) -> list[Write]:
        """Return the writes of the last two versions, falling back to a directory listing if there is no manifest."""
        manifest = files.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}")
        if manifest is None:
            return self._listed()
        return list(
            {
                Write.of(folder)
                for folders in json.loads(manifest).values()
                for folder in folders
            }
        )

    def _listed(self) -> list[Write]:
        success_markers = files.glob(
            self.spark, f"{files.escape_glob(self.path)}/[0-9]*.*.*.*/_SUCCESS"
        )
        return [Write.of(path.split("/")[-2]) for path in success_markers]

    def _current(self, version: int | None) -> list[Write]:
        writes = self._recent()
        latest = max((write.version for write in writes), default=-1)
        version = latest if version is None else version
        return _get_writes_for_version(
            version, writes if version >= latest - 1 else self._listed()
        )

    def _newest(
        self, deltas: list[Write], bucket_filter: Column | None = None
    ) -> DataFrame:
        if len(deltas) == 1:
            return self._load(deltas, self.schema, bucket_filter)
        delta_dfs = (
            self._load([w], self.schema, bucket_filter).withColumn(
                "_version", lit(w.version)
            )
            for w in deltas
        )
        df = reduce(DataFrame.unionByName, delta_dfs)
        latest_row = max_by(struct(*df.drop("_version").columns), "_version")
        return df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")

    def _part(self) -> Column:
        return pmod(F.hash(col(self.cluster_by).cast("string")), lit(N_PARTS))

    def _parts_of(self, rows: DataFrame) -> Column | None:
        """Build a filter on the hash buckets of ``rows``, or return None if there are too many for data skipping."""
        buckets = rows.agg(collect_set(self._part())).first()[0]
        return (
            expr(f"{PART} IN ({', '.join(map(str, buckets or [-1]))})")
            if len(buckets) < N_PARTS // 8
            else None
        )

    def _size(self, write: Write) -> int:
        return files.get_total_size(self.spark, f"{self.path}/{write.folder}")


def _get_writes_for_version(version: int, writes: list[Write]) -> list[Write]:
    active_writes = []
    for write in sorted(write for write in writes if write.version <= version):
        active_writes = [
            previous for previous in active_writes if previous.version < write.since
        ] + [write]
    return active_writes
