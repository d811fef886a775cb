"""Tables in Spark's session catalog, each stored as a plain Parquet directory.

The directory contains only the current rows, so ``spark.table`` and any Parquet reader return the
same data without this library. Jobs follow the write-audit-publish pattern: new rows are staged in
a draft next to the table and renamed into place only once complete and validated.
``INSERT OVERWRITE`` is unsuitable because it deletes the old rows before the new ones exist.

Replaced or dropped files are deleted if the current run created them. Otherwise they are archived
in ``_replaced``, which readers ignore, for their owner to clean up. Concurrent writes to a table
are not supported.
"""

from collections.abc import Iterable, Set
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import StructType

from shiftbook.operators.frames import empty_dataframe
from shiftbook.sources.locations import (
    Location,
    CreatedFileRegistry,
    TemporaryFolder,
    literal_path,
)
from shiftbook.sources.namespace import Namespace, sql_text
from shiftbook.sources.scratch import scoped_folder, scratch_scope

REPLACED_FOLDER = "_replaced"

# Marks a table with a completed write, or a staged partition that overwrites the existing one.
_SUCCESS_MARKER = "_SUCCESS"
_TAG_FILE = "_tag"
# In a draft, an empty file with this suffix marks the matching table file for removal.
_TOMBSTONE_SUFFIX = ".gone"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_KEYED_WRITE_OPTIONS = {
    # Key lookups read whole Parquet pages, so keep the pages small.
    "parquet.page.row.count.limit": 4096,
    # A dictionary larger than the CPU cache (e.g. for times of day) slows down every read and
    # write. Above this size in bytes, Parquet falls back to plain encoding.
    "parquet.dictionary.page.size": 64 << 10,
}

_created_files = CreatedFileRegistry()


class Table:
    """A table with a fixed schema, optionally partitioned by one date or integer column.

    If ``key`` is set, each file is sorted by it so that Parquet statistics allow data skipping.
    Writes accept an idempotency ``tag``, such as a streaming batch ID. A write with the table's
    latest tag is treated as a retry and skipped.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType | str,
        partition_by: str | None = None,
        key: str | None = None,
    ):
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = name
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by, self.key = partition_by, key
        self.sql_name = f"{namespace.name}.{name}"
        self._folder = namespace.folder / name
        self._incoming = namespace.folder / f"_incoming_{name}"
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self._folder.exists()

    def is_filled(self) -> bool:
        """Return whether any write, even an empty one, has completed since table creation."""
        return (self._folder / _SUCCESS_MARKER).exists() and not self._incoming.exists()

    def tag(self) -> str | None:
        """Return the tag of the latest tagged write, unless the table was overwritten since."""
        tag_file = self._folder / _TAG_FILE
        return tag_file.read_text() if tag_file.exists() else None

    def require_readable(self) -> None:
        """Fail unless the table exists and is not in the middle of being published."""
        if self._incoming.exists():
            raise OSError(
                f"{self.path} is being published. If its job has stopped, run it again."
            )
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        self._require_table()

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        return self._scan(self._paths_of(partitions))

    def read_with_files(self, partitions: Iterable | None = None) -> DataFrame:
        """Like :meth:`read`, but add each row's source ``file`` as a URI relative to the table."""
        paths = self._paths_of(partitions)
        uri = col("_metadata.file_path") if paths else lit("")
        relative_uri = substring_index(uri, "/", -2 if self.partition_by else -1)
        return self._scan(paths).select(*self.schema.names, relative_uri.alias("file"))

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read specific files, given as URIs from :meth:`read_with_files`."""
        self.require_readable()
        return self._scan(f"{self.path}/{unquote(file)}" for file in files)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values in ``df``, one per partition directory."""
        values_df = df.select(self.partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def create(self) -> None:
        """Prepare the table for writing, creating it empty if it does not exist."""
        self.recover()
        self.register()

    def register(self) -> None:
        """Register the table in the catalog: managed if new, external if its directory exists."""
        if self.namespace.has_table(self.name):
            return
        self._require_table()
        self.namespace.create()
        partitioning = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        location = (
            f"LOCATION {sql_text(self._folder.full_path())}" if self.exists() else ""
        )
        ddl = self.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({ddl}) USING parquet {partitioning} {location}"
        )
        if location:
            self._announce(_list_partition_values(self._folder))
        else:
            _created_files.add(self._folder)

    def recover(self) -> None:
        """Complete an interrupted publish, if there is one. Only writers call this."""
        if self._incoming.exists():
            self._move_in()
            self._announce(_list_partition_values(self._folder))

    def drop(self) -> None:
        """Drop the table from the catalog and remove its data, if it exists."""
        self.recover()
        self._require_table()
        is_registered = self.namespace.has_table(self.name)
        if (
            is_registered
            and self.spark.catalog.getTable(self.sql_name).tableType == "MANAGED"
        ):
            if self.exists() and not _created_files.forget(self._folder):
                self._set_aside(self._folder)
        else:
            self._take_out(self._folder)
        if is_registered:
            self.spark.sql(f"DROP TABLE {self.sql_name} PURGE")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a fresh read of it."""
        with scratch_scope():
            self.draft(df).publish()
        return self.read()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, creating the table if needed."""
        self.replace_partitions([], df, tag)

    def replace_partitions(
        self, partitions: Iterable, df: DataFrame, tag: str | None = None
    ) -> None:
        """Remove the given partitions and append ``df``, leaving other existing files untouched."""
        self._write_once(df, partitions, (), tag)

    def replace_files(
        self, files: Iterable[str], df: DataFrame, tag: str | None = None
    ) -> None:
        """Remove ``files``, given as URIs from :meth:`read_with_files`, and append ``df``."""
        self._write_once(df, [], files, tag)

    def compact(self) -> None:
        """Compact the small files left by appends into fewer, larger files."""
        self.recover()
        with scratch_scope():
            self.draft(self.read().hint("rebalance")).publish(self.tag())

    def draft(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        files: Iterable[str] = (),
        **metrics: Column,
    ) -> "Draft":
        """Write ``df`` to a staging directory hidden from readers and collect write metrics.

        Publishing replaces the given ``partitions`` (possibly empty) and ``files``, or the whole
        table if ``partitions`` is ``None``. ``metrics`` are aggregate expressions over ``df``. An
        unpublished draft is deleted when the enclosing scratch scope exits.
        """
        self.recover()
        partition_cols = [self.partition_by] if self.partition_by else []
        staging_dir = scoped_folder(self.spark, self.namespace.folder.path, "_draft")
        observation = Observation()
        aggs = (expr.alias(name) for name, expr in metrics.items())
        df = df.hint("rebalance", *partition_cols) if partition_cols else df
        df = df.observe(observation, count("*").alias("rows"), *aggs).to(self.schema)
        df = df.sortWithinPartitions(*partition_cols, self.key) if self.key else df
        options = _KEYED_WRITE_OPTIONS if self.key else {}
        df.write.options(**options).parquet(
            staging_dir.path, "append", partition_cols or None
        )
        replaced_dirs = None if partitions is None else self._folder_names(partitions)
        return Draft(
            self, staging_dir, replaced_dirs, [*map(unquote, files)], observation.get
        )

    def _write_once(
        self, df: DataFrame, partitions: Iterable, files: Iterable[str], tag: str | None
    ) -> None:
        self.recover()
        if tag is None or tag != self.tag():
            with scratch_scope():
                self.draft(df, partitions, files).publish(tag)

    def _paths_of(self, partitions: Iterable | None) -> list[str]:
        self.require_readable()
        if partitions is None:
            return [self.path]
        folders = (self._folder / name for name in self._folder_names(partitions))
        return [folder.path for folder in folders if folder.exists()]

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not (patterns := [*map(literal_path, paths)]):
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*patterns).select(*self.schema.names)

    def _publish(self, draft: "Draft", tag: str | None) -> None:
        """Commit the draft with a single rename, after which any writer can finish publishing."""
        self._require_table()
        if draft.replaced is None or not self.is_filled():
            (draft.folder / _SUCCESS_MARKER).touch()
        else:
            for name in (
                [_SUCCESS_MARKER] if draft.metrics["rows"] else draft.folder.names()
            ):
                draft.folder.discard(name)
            for name in draft.replaced:
                (draft.folder / name / _SUCCESS_MARKER).touch()
            for name in draft.replaced_files:
                (draft.folder / f"{name}{_TOMBSTONE_SUFFIX}").touch()
        if tag is not None:
            (draft.folder / _TAG_FILE).create_text(tag)
        draft.folder.move_to(self._incoming)
        _created_files.add(self._incoming)
        self._move_in()

    def _move_in(self) -> None:
        self.register()
        new_values = _list_partition_values(self._incoming)
        old_values = (
            _list_partition_values(self._folder)
            if (self._incoming / _SUCCESS_MARKER).exists()
            else set()
        )
        self._merge(self._incoming, self._folder)
        self._announce(new_values, old_values - new_values)
        self._take_out(self._incoming)

    def _merge(self, source: Location, target: Location) -> None:
        """Overwrite ``target``, or merge recursively if ``source`` is an unmarked directory."""
        if (
            source.is_folder()
            and target.exists()
            and not (source / _SUCCESS_MARKER).exists()
        ):
            for name in source.names():
                if name.endswith(_TOMBSTONE_SUFFIX):
                    self._take_out(target / name.removesuffix(_TOMBSTONE_SUFFIX))
                else:
                    self._merge(source / name, target / name)
        else:
            self._take_out(target)
            _created_files.move(source, target)

    def _take_out(self, location: Location) -> None:
        if location.exists() and not _created_files.delete(location):
            self._set_aside(location)

    def _set_aside(self, location: Location) -> None:
        relative_path = location.path.removeprefix(self.namespace.folder.path).lstrip(
            "/"
        )
        location.move_to(
            self.namespace.folder / REPLACED_FOLDER / uuid4().hex / relative_path
        )

    def _announce(self, added: Set[str], removed: Set[str] = frozenset()) -> None:
        """Sync added and removed partitions to the catalog and refresh its file listing."""

        def format_partition_specs(values: Set[str]) -> list[str]:
            literals = (
                "NULL" if value == _NULL_PARTITION else sql_text(value)
                for value in values
            )
            return [
                f"PARTITION ({self.partition_by} = {literal})" for literal in literals
            ]

        alter = f"ALTER TABLE {self.sql_name}"
        if removed:
            self.spark.sql(
                f"{alter} DROP IF EXISTS {', '.join(format_partition_specs(removed))}"
            )
        if added:
            self.spark.sql(
                f"{alter} ADD IF NOT EXISTS {' '.join(format_partition_specs(added))}"
            )
        else:
            self.spark.catalog.refreshTable(self.sql_name)

    def _require_table(self) -> None:
        if not (self._folder / _SUCCESS_MARKER).exists() and self._folder.names():
            raise FileExistsError(
                f"{self.path} holds something other than a finished table."
            )

    def _folder_names(self, partitions: Iterable) -> list[str]:
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [f"{self.partition_by}={value}" for value in sorted(values)]


@dataclass(frozen=True)
class Draft:
    """A staged write that has not been published yet, with its write ``metrics``."""

    table: Table
    folder: TemporaryFolder
    replaced: list[str] | None
    replaced_files: list[str]
    metrics: dict

    def publish(self, tag: str | None = None) -> None:
        """Make the staged rows visible to all readers of the table."""
        self.table._publish(self, tag)


def _list_partition_values(folder: Location) -> set[str]:
    return {name.partition("=")[2] for name in folder.names() if "=" in name}
