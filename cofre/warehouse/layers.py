"""The warehouse: a folder containing tables named ``layer.table`` and exports at stable paths."""

import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cofre.folders import THIS_RUN, Folder, generate_unique_name, create_scratch_folder
from cofre.runtime import concurrently
from cofre.warehouse import catalog
from cofre.warehouse.table import Table, write_folder


class Warehouse:
    """A collection of named tables. Each layer is created implicitly with its first table.

    The jobs use these layers: ``landing`` (the latest batch of each source table), ``raw``
    (everything loaded so far), ``mart`` (models), ``meta`` (load log and test results),
    ``accepted`` and ``quarantine`` (rows that passed and failed tests), ``state`` (streaming
    state) and ``shared`` (copies without PII).

    Each layer maps to the schema ``PREFIX_layer`` in the session catalog.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = "bank"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Folder(spark, self.root)
        self._catalog_prefix = catalog_prefix

    @classmethod
    def open(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or create a temporary one scoped to the application.

        In a persistent catalog, a temporary warehouse uses the prefix ``trial`` so that it cannot
        overwrite the entries of a real warehouse.
        """
        if root:
            return cls(spark, root)
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        prefix = "bank" if is_in_memory else "trial"
        return cls(spark, create_scratch_folder(spark, "warehouse").path, prefix)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to ``layer.table``, which need not exist yet."""
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"A table name has the form layer.table, unlike {name!r}")
        return Table(self, name, partition_by)

    def read_table(self, name: str) -> DataFrame:
        """Read the current snapshot of ``layer.table``."""
        return self.table(name).read()

    def read_raw(self, name: str) -> DataFrame:
        """Read a table from the raw layer, so that models can use the warehouse as a source."""
        return self.read_table(f"raw.{name}")

    def replace_together(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables atomically, using one commit marker for all their manifests."""
        with concurrently(self.spark) as submit:
            futures = [
                submit(self.table(name).prepare_replace, df)
                for name, df in dfs_by_table.items()
            ]
        commit_marker = f"switches/{uuid4().hex}"
        for future in futures:
            future.result().publish(switch=commit_marker)
        self.files.create_file(commit_marker, b"")

    def table_names(self) -> list[str]:
        """Return the names of all committed tables."""
        candidates = (
            path.removeprefix("tables/") for path in self.files.find("tables/*.*")
        )
        return [name for name in candidates if self.table(name).exists()]

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view named ``layer_table``."""
        for name in self.table_names():
            self.read_table(name).createOrReplaceTempView(name.replace(".", "_"))

    def catalog_name(self, name: str) -> str:
        """Return the qualified catalog name of ``layer.table``."""
        return f"{self._catalog_prefix}_{name}"

    def publish_in_catalog(self, name: str) -> None:
        """Register the table's current snapshot in the catalog, compacting it first if needed."""
        table = self.table(name)
        table.compact()
        folder = Folder(self.spark, *table.paths())
        catalog.register_external_table(
            self.spark, self.catalog_name(name), table.schema(), folder.uri()
        )

    def keep_catalog_current(self, *names: str) -> None:
        """Rerun `publish_in_catalog` for any of the given tables that are already registered."""
        for name in filter(self._folder_in_catalog, names):
            self.publish_in_catalog(name)

    def export_path(self, name: str) -> str:
        """Return the stable path from which other tools read the latest version of an export."""
        return f"{self.root}/export/{name}"

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON to a staging folder, move it to the export path, and read it back.

        The previous export is deleted if this run wrote it; otherwise `unused_paths` lists it.
        """
        staging_path = f"data/export.{name}/{generate_unique_name()}"
        target_path = f"export/{name}"
        df.write.json(f"{self.root}/{staging_path}", ignoreNullFields=False)
        self.files.write_file(f"{staging_path}/_{THIS_RUN}", b"")
        is_from_this_run = bool(self.files.find(f"{target_path}/_{THIS_RUN}"))
        superseded_path = f"superseded/{name}/{generate_unique_name() if is_from_this_run else uuid4().hex}"
        if self.files.find(target_path):
            self.files.move(target_path, superseded_path)
        self.files.move(staging_path, target_path)
        if is_from_this_run:
            self.files.remove(superseded_path)
        return self.spark.read.json(self.export_path(name), df.schema)

    def export_lines(self, name: str, lines: Sequence[str]) -> None:
        """Overwrite a small export without retaining the previous version."""
        content = "".join(f"{line}\n" for line in lines).encode()
        self.files.write_file(f"export/{name}/{name}.json", content)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with its tables to keep them in sync."""
        return f"{self.root}/streams/{stream_name}"

    def files_in(self, folder: str) -> list[str]:
        """List the Parquet files produced by one write."""
        return self.files.find(
            f"{folder}/*/*.parquet" if "=" in folder else f"{folder}/*.parquet"
        )

    def unused_paths(self) -> list[str]:
        """List old manifests, old exports and unreferenced data for a retention job to delete.

        This includes in-progress writes and versions still being read. A path is safe to delete
        if it appears in two listings taken further apart than the longest job's runtime.
        """
        return [f"{self.root}/{path}" for path in self._unused()]

    def discard_own_leftovers(self, *names: str) -> None:
        """Delete unreferenced data that this run wrote for these tables, which must be idle."""
        for path in self._unused():
            if THIS_RUN in path and path.split("/")[1] in names:
                self.files.remove(path)

    def _unused(self) -> list[str]:
        names = self.table_names()
        absolute_paths = (
            p for t in map(self.table, names) for p in (t.pointer_file(), *t.paths())
        )
        referenced = {path.removeprefix(f"{self.root}/") for path in absolute_paths}
        referenced |= set(filter(None, map(self._folder_in_catalog, names)))
        partly_referenced = set(map(write_folder, referenced)) - referenced
        candidates = [
            *self.files.find("superseded/*/*"),
            *self.files.find("tables/*/*.json"),
        ]
        for folder in self.files.find("data/*/*"):
            candidates += (
                self.files_in(folder) if folder in partly_referenced else [folder]
            )
        return sorted(path for path in candidates if path not in referenced)

    def _folder_in_catalog(self, name: str) -> str | None:
        """Return the folder in this warehouse that the table's catalog entry points to, if any."""
        location = catalog.get_table_location(self.spark, self.catalog_name(name)) or ""
        folder = "/".join(location.split("/")[-3:])
        return (
            folder if folder.startswith("data/") and self.files.find(folder) else None
        )
