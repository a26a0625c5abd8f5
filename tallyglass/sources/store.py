"""Versioned table storage with atomic multi-table commits.

A store is a directory of plain Parquet. Every write goes to a new subdirectory, called a *part*,
and nothing is overwritten or deleted. A change is committed by writing a small manifest last,
which lists the parts of each table:

    <root>/<table>/part=00000000-<random>/*.parquet
    <root>/_versions/000000000001.json

A job that stops before committing leaves the previous version intact. A store supports a single
writer and any number of concurrent readers.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyglass.functions.constants import empty_df_like
from tallyglass.operators.joins import null_safe_join_condition
from tallyglass.operators.mutations import filter_new_rows, last_id
from tallyglass.schemas import TABLES
from tallyglass.scratch import new_scratch_dir
from tallyglass.sources.files import FileSystemClient
from tallyglass.sources.layouts import PARTITION_COLUMN, PARTITION_LAYOUTS

_PART = "part"
_VERSIONS_DIR = "_versions"
_MAX_CONCURRENT_WRITES = 8
_PARTS_PER_MERGE = 16
# Spark's default broadcast threshold. Readers can apply upserts up to this size without a shuffle.
_SMALL_UPSERT_BYTES = 10 * 2**20


class Store:
    """The tables under `root`, as of `version` or the latest. `root` defaults to a scratch path.

    `opening` maps table names to their seed data, which is read in place until the first change
    to the table copies it into the store, and is ignored after that. `origin` is the path of the
    exports that the seed data comes from.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        opening: Mapping[str, DataFrame] | None = None,
        origin: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_scratch_dir(spark, "store"))
        self.opening = dict(opening or {})
        self._files = FileSystemClient(spark, self.root)
        self.version = self._latest_version() if version is None else version
        self._manifest = {"tables": {}, "marks": {}}
        if self.version:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )
        self.origin = (
            FileSystemClient(spark, origin).qualified(origin)
            if origin
            else self._manifest.get("origin")
        )

    @property
    def tables(self) -> list[str]:
        """The sorted names of the stored tables."""
        return sorted(self._manifest["tables"])

    def mark(self, name: str) -> int | None:
        """Return the last committed offset for an input, or None if there is none."""
        return self._manifest["marks"].get(name)

    def read(self, name: str, *, like: DataFrame | None = None) -> DataFrame:
        """Read a table, falling back to its seed data, then to an empty copy of `like`."""
        if name in self._manifest["tables"]:
            table_meta = self._manifest["tables"][name]
            return _read_current_rows(self, name, table_meta, table_meta["parts"])
        if name in self.opening:
            return self.opening[name]
        if like is None:
            raise KeyError(f"{self.root} has no table {name}")
        return empty_df_like(like)

    def single_folder(self, name: str) -> str:
        """Return the full path of a newly replaced or compacted table, for any Parquet reader."""
        first_part, *other_parts = self._manifest["tables"][name]["parts"]
        if other_parts:
            raise ValueError(f"{name} has several parts; compact it first")
        return self._files.qualified(_part_path(self, name, first_part))

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction whose writes run concurrently and commit only if all succeed."""
        manifest = deepcopy(self._manifest) | {"origin": self.origin}
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            change = Change(self, manifest, pool)
            yield change
            change.wait()
        self._files.create_text(
            self._manifest_path(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self._manifest = manifest

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table, commit, and return the stored rows."""
        with self.change() as change:
            return change.replace(name, df).result()

    def compact(self, name: str, *, last: int | None = None) -> None:
        """Rewrite all of a table's parts, or only the `last` N, as one part in its layout."""
        with self.change() as change:
            change.merge_parts(name, last)

    def fold_large_upserts(self, *, above: int = _SMALL_UPSERT_BYTES) -> None:
        """Compact tables whose upserts exceed `above` bytes, by default the broadcast threshold."""
        for name, table_meta in self._manifest["tables"].items():
            upsert_paths = (
                _part_path(self, name, part)
                for part in table_meta["parts"]
                if part["supersedes"]
            )
            if sum(map(self._files.size, upsert_paths)) > above:
                self.compact(name)

    def merge_small_parts(self, *, at: int = _PARTS_PER_MERGE) -> None:
        """Run tiered compaction: merge a table's last `at` parts if their write counts are equal.

        When called after every change, this keeps both the number of parts and the write
        amplification logarithmic in the number of changes.
        """
        for name in self.tables:
            write_counts = [
                part["writes"] for part in self._manifest["tables"][name]["parts"][-at:]
            ]
            if write_counts == write_counts[:1] * at:
                self.compact(name, last=at)
                self.merge_small_parts(at=at)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{version:012d}.json"

    def _latest_version(self) -> int:
        latest_filename = self._files.last_name(
            f"{self.root}/{_VERSIONS_DIR}", "*.json"
        )
        return int(latest_filename.removesuffix(".json")) if latest_filename else 0


class Change:
    """A transaction: a set of writes that are committed atomically.

    Each write starts immediately in the background and returns a future of the written rows.
    Downstream steps can read those back to avoid recomputing them.
    """

    def __init__(self, store: Store, manifest: dict, pool: ThreadPoolExecutor):
        self.store = store
        self._manifest = manifest
        self._pool = pool
        self._writes: list[Future[DataFrame]] = []

    def replace(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Replace the contents of a table."""
        schema = _drop_partition_column(name, df).schema.toNullable().jsonValue()
        self._manifest["tables"][name] = {"schema": schema, "key": None, "parts": []}
        return self._write(name, df)

    def append(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Append rows to a table, creating it if needed."""
        return self._write(name, df) if self._open(name) else self.replace(name, df)

    def append_new(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> Future[DataFrame]:
        """Append only the rows whose key is not already in the table."""
        return self.append(
            name, filter_new_rows(df, self.store.read(name, like=df), key_columns)
        )

    def upsert(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> Future[DataFrame]:
        """Upsert rows by key. `df` must have one row per key.

        Uses merge-on-read: only the new rows are written, and readers filter out superseded ones.
        """
        if not self._open(name):
            return self.replace(name, df)
        self._manifest["tables"][name]["key"] = list(key_columns)
        return self._write(name, df, supersedes=True)

    def merge_parts(self, name: str, last: int | None) -> Future[DataFrame]:
        """Compact a table's `last` N parts, or all of them, into a single part."""
        table_meta = self._manifest["tables"][name]
        start_index = -last if last else 0
        table_meta["parts"], parts_to_merge = (
            table_meta["parts"][:start_index],
            table_meta["parts"][start_index:],
        )
        df = _read_current_rows(self.store, name, table_meta, parts_to_merge)
        return self._write(
            name,
            PARTITION_LAYOUTS[name].cluster(df) if name in PARTITION_LAYOUTS else df,
            supersedes=bool(table_meta["parts"])
            and any(part["supersedes"] for part in parts_to_merge),
            writes=sum(part["writes"] for part in parts_to_merge),
        )

    def last_id(self, name: str) -> Column:
        """Return a table's maximum key, or 0. Call this before the change writes to the table.

        The result is cached in the manifest, so each part is scanned only once.
        """
        key_column = TABLES[name].key
        if name not in self._manifest["tables"]:
            return (
                last_id(self.store.opening[name], key_column)
                if name in self.store.opening
                else lit(0)
            )
        table_meta = self._manifest["tables"][name]
        if unscanned_parts := [
            part for part in table_meta["parts"] if "last_id" not in part
        ]:
            df = _scan_parts(
                self.store,
                name,
                StructType.fromJson(table_meta["schema"]),
                unscanned_parts,
            )
            (max_id,) = df.agg(F.max(key_column)).first()
            for part in unscanned_parts:
                part["last_id"] = max_id
        return lit(
            max({part["last_id"] for part in table_meta["parts"]} - {None}, default=0)
        )

    def drop(self, *names: str) -> None:
        """Drop tables from the new version if they exist. Their data files are not deleted."""
        for name in names:
            self._manifest["tables"].pop(name, None)

    def mark(self, name: str, offset: int) -> None:
        """Record the offset up to which an input has been processed."""
        self._manifest["marks"][name] = offset

    def wait(self) -> None:
        """Wait for all writes to finish, re-raising the first failure."""
        for future in self._writes:
            future.result()

    def _open(self, name: str) -> bool:
        """Initialize the table from its seed data if needed, and return whether it exists."""
        if name not in self._manifest["tables"] and name in self.store.opening:
            self.replace(name, self.store.opening[name])
        return name in self._manifest["tables"]

    def _write(
        self, name: str, df: DataFrame, *, supersedes: bool = False, writes: int = 1
    ) -> Future[DataFrame]:
        table_meta = self._manifest["tables"][name]
        schema = StructType.fromJson(table_meta["schema"])
        data_df = _drop_partition_column(name, df)
        if sorted(data_df.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in schema
        ):
            raise TypeError(
                f"{name} is {schema.simpleString()}, not {data_df.schema.simpleString()}"
            )
        part_id = f"{len(table_meta['parts']):08d}-{uuid4().hex}"
        part = {"folder": part_id, "supersedes": supersedes, "writes": writes}
        table_meta["parts"].append(part)

        @inheritable_thread_target(self.store.spark)
        def write_part() -> DataFrame:
            if name in PARTITION_LAYOUTS:
                PARTITION_LAYOUTS[name].write(df, _part_path(self.store, name, part))
            else:
                df.write.parquet(_part_path(self.store, name, part))
            return _scan_parts(self.store, name, schema, [part]).select(*schema.names)

        self._writes.append(self._pool.submit(write_part))
        return self._writes[-1]


def _drop_partition_column(name: str, df: DataFrame) -> DataFrame:
    """Drop the partition column that the table's layout may already have added."""
    return df.drop(PARTITION_COLUMN) if name in PARTITION_LAYOUTS else df


def _part_path(store: Store, name: str, part: dict) -> str:
    return f"{store.root}/{name}/{_PART}={part['folder']}"


def _read_current_rows(
    store: Store, name: str, table_meta: dict, parts: Sequence[dict]
) -> DataFrame:
    """Read the given parts, excluding rows superseded by a later upsert among them."""
    schema = StructType.fromJson(table_meta["schema"])
    df = _scan_parts(store, name, schema, parts)
    upsert_parts = [part for part in parts[1:] if part["supersedes"]]
    if upsert_parts:
        upserts_df = _scan_parts(store, name, schema, upsert_parts).alias("later")
        is_older = col(f"stored.{_PART}") < col(f"later.{_PART}")
        is_superseded = (
            null_safe_join_condition("stored", "later", table_meta["key"], schema)
            & is_older
        )
        df = df.alias("stored").join(upserts_df, is_superseded, "anti")
    return df.select(*schema.names)


def _scan_parts(
    store: Store, name: str, schema: StructType, parts: Sequence[dict]
) -> DataFrame:
    """Read all rows of the given parts, with a column identifying each row's part."""
    layout = PARTITION_LAYOUTS.get(name)
    read_schema = StructType(list(schema)).add(_PART, "string")
    reader = store.spark.read.schema(
        read_schema.add(PARTITION_COLUMN, "string") if layout else read_schema
    )
    paths = [_part_path(store, name, part) for part in parts]
    df = reader.option("basePath", f"{store.root}/{name}").parquet(*paths)
    return layout.prunable(df) if layout else df
