"""Atomic overwrite, append and upsert for plain Parquet tables.

Parquet has no ``MERGE``, and overwriting a folder loses data if the job fails. Every write
therefore goes to a new folder, and a small manifest of the table's paths is committed last. Upserts
are copy-on-write: only files containing a matching key are rewritten, using an anti join, so reads
are always plain scans. Each table assumes a single writer at a time.
"""

import io
import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import TYPE_CHECKING, Any, NamedTuple
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cofre.folders import Folder, generate_unique_name
from cofre.runtime import can_broadcast, estimate_input_bytes

if TYPE_CHECKING:
    from cofre.warehouse.layers import Warehouse


class MicroBatch(NamedTuple):
    """The stream name and batch id of a micro-batch, used to detect replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class Batch:
    """Staged rows that are written to storage but invisible to readers until committed."""

    table: "Table"
    folder: str
    schema: StructType
    row_count: int
    metrics: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.table.scan(self.schema, [self.folder])


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one table version. Paths are folders or files, relative to the warehouse."""

    number: int = 0
    schema: dict | None = None
    paths: Sequence[str] = ()
    last_micro_batch: dict[str, int] = field(default_factory=dict)
    receipt: dict | None = None
    partition_by: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"


@dataclass(frozen=True)
class Change:
    """A pending table version whose data is fully written and takes effect on commit."""

    table: "Table"
    before: TableManifest
    schema: dict
    paths: Sequence[str]
    removed_rows: int = 0

    def publish(
        self,
        micro_batch: MicroBatch | None = None,
        receipt: dict | None = None,
        switch: str | None = None,
    ) -> None:
        """Commit the change by writing its manifest. Fails if the table was modified concurrently.

        Args:
            receipt: A small metadata record stored atomically with the commit; see `Table.receipt`.
            switch: A commit marker file in the warehouse. Readers see the previous version until
                it exists.
        """
        manifest = TableManifest(
            self.before.number + 1,
            self.schema,
            self.paths,
            self.before.last_micro_batch | dict([micro_batch] if micro_batch else []),
            receipt or self.before.receipt,
            self.table.partition_by,
        )
        payload = {"after": asdict(manifest)}
        if switch:
            payload |= {
                "switch": switch,
                "before": asdict(self.before) | {"number": manifest.number},
            }
        self.table.pointers.create_file(
            manifest.file_name, json.dumps(payload).encode()
        )


class _FileMatches(NamedTuple):
    """Files with matching keys, the matched row count, and the files' unmatched rows if staged."""

    files: set[str]
    row_count: int
    survivors: DataFrame | None = None


def key_bounds(rows: DataFrame, key_col: str | None) -> dict[str, Column]:
    """Return min/max aggregates of an integer key, collected when staging for upsert data skipping."""
    if key_col in rows.columns and isinstance(
        rows.schema[key_col].dataType, IntegralType
    ):
        return {
            f"lowest {key_col}": F.min(key_col),
            f"highest {key_col}": F.max(key_col),
        }
    return {}


class Table:
    """A `Warehouse` table, optionally partitioned by the ``partition_by`` column."""

    def __init__(
        self, warehouse: "Warehouse", name: str, partition_by: str | None = None
    ):
        self.spark = warehouse.spark
        self.name = name
        self.pointers = Folder(self.spark, f"{warehouse.root}/tables/{name}")
        self.partition_by = partition_by
        self._warehouse = warehouse

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().schema is not None

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        manifest = self._published()
        return self.scan(StructType.fromJson(manifest.schema), manifest.paths)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using a semi join on all of its columns."""
        df = self.read()
        return df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)

    def schema(self) -> StructType:
        """Return the schema from the manifest without opening any data files."""
        return StructType.fromJson(self._published().schema)

    def paths(self) -> list[str]:
        """Return the current data folders and files; a single folder after `replace` or `compact`."""
        return [f"{self._warehouse.root}/{path}" for path in self._current().paths]

    def pointer_file(self) -> str:
        """Return the path of the current manifest file."""
        return f"{self.pointers.path}/{self._current().file_name}"

    def has_applied(self, micro_batch: MicroBatch) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, was committed."""
        return (
            self._current().last_micro_batch.get(micro_batch.stream, -1)
            >= micro_batch.number
        )

    def receipt(self) -> dict | None:
        """Return the latest commit metadata, which lets a retry finish any post-commit steps."""
        return self._current().receipt

    def stage(
        self, rows: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> Batch:
        """Write the rows without committing them, collecting the given metrics during the write."""
        # Partition discovery only works across writes if each write folder is also a partition.
        folder = f"data/{self.name}/{'write=' if self.partition_by else ''}{generate_unique_name()}"
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in (metrics or {}).items()]
        output_df = (
            rows.hint("rebalance", self.partition_by) if self.partition_by else rows
        )
        observed_df = output_df.observe(
            observation, F.count("*").alias("row_count"), *metric_cols
        )
        observed_df.write.parquet(
            f"{self._warehouse.root}/{folder}", partitionBy=self.partition_by
        )
        metric_values = observation.get
        return Batch(
            self, folder, rows.schema, metric_values.pop("row_count"), metric_values
        )

    def stage_records(self, records: Sequence[Mapping], schema: StructType) -> Batch:
        """Stage a few records directly from the driver, avoiding the overhead of a Spark job."""
        folder = f"data/{self.name}/{generate_unique_name()}"
        buffer = io.BytesIO()
        pq.write_table(
            pa.Table.from_pylist(list(records), to_arrow_schema(schema)), buffer
        )
        self._warehouse.files.write_file(
            f"{folder}/part-00000.parquet", buffer.getvalue()
        )
        return Batch(self, folder, schema, len(records), {})

    def replace(
        self, rows: DataFrame | Batch, micro_batch: MicroBatch | None = None
    ) -> None:
        """Overwrite the table's data and schema."""
        self.prepare_replace(rows).publish(micro_batch)

    def append(
        self, rows: DataFrame | Batch, micro_batch: MicroBatch | None = None
    ) -> None:
        """Append rows, creating the table if needed. Columns not in its schema are ignored."""
        manifest = self._current()
        self._adding(manifest, manifest.paths, self._staged(rows)).publish(micro_batch)

    def upsert(
        self,
        rows: DataFrame | Batch,
        key_cols: Sequence[str],
        removing: DataFrame | Batch | None = None,
        micro_batch: MicroBatch | None = None,
    ) -> None:
        """Upsert the rows and commit the result; see `prepare_upsert`."""
        self.prepare_upsert(rows, key_cols, removing).publish(micro_batch)

    def compact(self) -> None:
        """Rewrite the table into a single folder, merging the small files from many writes."""
        manifest = self._published()
        if manifest.paths != [write_folder(manifest.paths[0])]:
            Table(self._warehouse, self.name, manifest.partition_by).replace(
                self.read()
            )

    def prepare_replace(self, rows: DataFrame | Batch) -> Change:
        """Stage a full overwrite without committing it."""
        batch = self._staged(rows)
        return Change(self, self._current(), batch.schema.jsonValue(), [batch.folder])

    def prepare_upsert(
        self,
        rows: DataFrame | Batch,
        key_cols: Sequence[str],
        removing: DataFrame | Batch | None = None,
        within: Column | None = None,
        is_snapshot: bool = False,
    ) -> Change:
        """Stage a change that deletes the rows whose key is in ``removing`` and inserts ``rows``.

        ``removing`` defaults to the keys of ``rows``; any additional keys are deletes. A null in
        the first key column never matches, while the other key columns use null-safe equality.
        A batch containing only new keys rewrites no files.

        Args:
            within: A predicate used to prune the scan. Every row to be deleted must satisfy it.
            is_snapshot: The keys are unique and form a full snapshot of the source, so few rows
                are likely to be retained. Unless the table is over twice the key batch's size, one
                join finds both the matching files and the retained rows. The result is the same.
        """
        manifest = self._current()
        batch = self._staged(rows, key_cols[0])
        delete_batch = (
            batch if removing is None else self._staged(removing, key_cols[0])
        )
        if manifest.schema is None or not delete_batch.row_count:
            return self._adding(manifest, manifest.paths, batch)
        schema = StructType.fromJson(manifest.schema)
        target_df = self.scan(schema, manifest.paths)
        use_single_join = (
            is_snapshot
            and within is None
            and self._suits_one_join(target_df, delete_batch)
        )
        matched_files, deleted_count, retained_df = _find_matching_files(
            target_df if within is None else target_df.where(within),
            delete_batch,
            key_cols,
            stage=self.stage if use_single_join else None,
        )
        paths = list(self._without(manifest.paths, matched_files))
        if matched_files:
            if retained_df is None:
                matched_files_df = self.scan(schema, sorted(matched_files))
                retained_df = _join_on_keys(
                    matched_files_df, delete_batch, key_cols, "left_anti"
                )
            # Without a sort, a shuffle join would spread each file's key range across all new files.
            preserves_order = can_broadcast(delete_batch.rows.select(*key_cols))
            rewritten = self.stage(
                retained_df if preserves_order else retained_df.sort(*key_cols)
            )
            paths += [rewritten.folder] if rewritten.row_count else []
        return replace(self._adding(manifest, paths, batch), removed_rows=deleted_count)

    def scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read the given subset of the table's paths."""
        root = self._warehouse.root
        reader = self.spark.read.schema(schema)
        absolute_paths = [f"{root}/{path}" for path in paths]
        if "/write=" in paths[0]:
            reader = reader.option("basePath", f"{root}/data/{self.name}")
        return reader.parquet(*absolute_paths).select(schema.names)

    def _staged(self, rows: DataFrame | Batch, key_col: str | None = None) -> Batch:
        return (
            rows
            if isinstance(rows, Batch)
            else self.stage(rows, key_bounds(rows, key_col))
        )

    def _suits_one_join(self, target_df: DataFrame, key_batch: Batch) -> bool:
        """Return whether the table is unpartitioned and small enough for a single-join upsert.

        A partitioned write shuffles after the join, so a retried task would double-count rows.
        """
        return not self.partition_by and estimate_input_bytes(
            target_df
        ) <= 2 * estimate_input_bytes(key_batch.rows)

    def _published(self) -> TableManifest:
        manifest = self._current()
        if manifest.schema is None:
            raise LookupError(
                f"Table {self.name} does not exist in {self._warehouse.root}"
            )
        return manifest

    def _current(self) -> TableManifest:
        file_name = self.pointers.last_name("*.json")
        if file_name is None:
            return TableManifest()
        payload = json.loads(self.pointers.read_text(file_name))
        is_pending = "switch" in payload and not self._warehouse.files.find(
            payload["switch"]
        )
        return TableManifest(**payload["before" if is_pending else "after"])

    def _adding(
        self, manifest: TableManifest, paths: Sequence[str], batch: Batch
    ) -> Change:
        schema = manifest.schema or batch.schema.jsonValue()
        batch_types = {column.name: column.dataType for column in batch.schema}
        columns = StructType.fromJson(schema)
        if mismatched_cols := [
            c.simpleString() for c in columns if batch_types.get(c.name) != c.dataType
        ]:
            raise ValueError(
                f"Rows for table {self.name} lack the columns {', '.join(mismatched_cols)}"
            )
        new_paths = [batch.folder] if batch.row_count or not paths else []
        return Change(self, manifest, schema, [*paths, *new_paths])

    def _without(
        self, paths: Sequence[str], excluded_files: Collection[str]
    ) -> Iterator[str]:
        """Yield the paths minus the excluded files, expanding affected folders into their files."""
        affected_folders = {write_folder(file) for file in excluded_files}
        for path in paths:
            expanded_paths = (
                self._warehouse.files_in(path) if path in affected_folders else [path]
            )
            yield from (file for file in expanded_paths if file not in excluded_files)


def write_folder(path: str) -> str:
    """Return the ``data/TABLE/WRITE`` folder that contains the path."""
    return "/".join(path.split("/")[:3])


def _find_matching_files(
    target_df: DataFrame,
    key_batch: Batch,
    key_cols: Sequence[str],
    stage: Callable[[DataFrame], Batch] | None = None,
) -> _FileMatches:
    """Find the files with matching keys, scanning only the key columns within `key_bounds`.

    If ``stage`` is given, join full rows instead and stage the unmatched ones in the same pass.
    """
    if stage:
        return _stage_unmatched_rows(target_df, key_batch, key_cols, stage)
    min_key, max_key = (
        key_batch.metrics.get(f"{bound} {key_cols[0]}")
        for bound in ("lowest", "highest")
    )
    if min_key is not None:
        target_df = target_df.where(F.col(key_cols[0]).between(min_key, max_key))
    file_keys_df = target_df.select(
        *key_cols, F.col("_metadata.file_path").alias("_file")
    )
    counts = dict(
        _join_on_keys(file_keys_df, key_batch, key_cols, "left_semi")
        .groupBy("_file")
        .count()
        .collect()
    )
    return _FileMatches(set(map(_to_relative_path, counts)), sum(counts.values()))


def _stage_unmatched_rows(
    target_df: DataFrame,
    key_batch: Batch,
    key_cols: Sequence[str],
    stage: Callable[[DataFrame], Batch],
) -> _FileMatches:
    """Stage the unmatched rows, recording which files contain matches during the same write.

    Each row carries only a checksum of its file name through the shuffle. Files with colliding
    checksums are rewritten together, which does not affect the result.
    """
    checksum_df = target_df.withColumn("_file_checksum", F.crc32("_metadata.file_name"))
    is_matched = F.isnotnull(f"_{key_cols[0]}")
    observation = Observation()
    joined_df = _join_on_keys(checksum_df, key_batch, key_cols, "left").observe(
        observation,
        F.collect_set(F.when(is_matched, F.col("_file_checksum"))).alias("files"),
        F.count_if(is_matched).alias("rows"),
    )
    unmatched_df = stage(joined_df.where(~is_matched).select(checksum_df.columns)).rows

    checksums = {
        file: crc32(file.rpartition("/")[2].encode()) for file in target_df.inputFiles()
    }
    unmatched_checksums = set(checksums.values()) - set(observation.get["files"])
    matched_files = {
        _to_relative_path(file)
        for file in checksums
        if checksums[file] not in unmatched_checksums
    }
    retained_df = unmatched_df.where(
        ~F.col("_file_checksum").isin(unmatched_checksums)
    ).drop("_file_checksum")
    if can_broadcast(unmatched_df):
        # The rows fit in one small file, and sorting a single partition avoids sampling and a shuffle.
        retained_df = retained_df.coalesce(1)
    return _FileMatches(matched_files, observation.get["rows"], retained_df)


def _to_relative_path(file: str) -> str:
    return f"data/{file.rpartition('/data/')[2]}"


def _join_on_keys(
    rows: DataFrame, key_batch: Batch, key_cols: Sequence[str], how: str
) -> DataFrame:
    first_col, *other_cols = key_cols
    conditions = [
        F.col(first_col) == F.col(f"_{first_col}"),
        *(F.equal_null(c, f"_{c}") for c in other_cols),
    ]
    return rows.join(
        key_batch.rows.select([F.col(c).alias(f"_{c}") for c in key_cols]),
        conditions,
        how,
    )
