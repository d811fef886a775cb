"""Register a directory of tables as a database in Spark's session catalog."""

import re
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shiftbook.sources.locations import Location


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class Namespace:
    """A database whose tables are the immediate subdirectories of ``root``.

    By default ``name`` is derived from the path, so different directories never collide in the
    catalog.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        if name is not None and not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and underscores: {name}"
            )
        self.spark = spark
        self.folder = Location(spark, root)
        self.name = name or _derive_database_name(self.folder.full_path())

    def create(self) -> None:
        """Enter the database in the catalog. Fail if its name stands for another folder there."""
        if not self._exists():
            location = sql_text(self.folder.full_path())
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}"
            )

    def has_table(self, table_name: str) -> bool:
        """Return whether the table is registered in the catalog under this database."""
        return (
            self.spark.catalog.tableExists(f"{self.name}.{table_name}")
            and self._exists()
        )

    def _exists(self) -> bool:
        if not self.spark.catalog.databaseExists(self.name):
            return False
        db_path = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        if Location(self.spark, db_path).full_path() != self.folder.full_path():
            raise FileExistsError(
                f"The database {self.name} belongs to another folder, {db_path}."
            )
        return True


# Destination for a job's tables: a directory path, or a Namespace that also names the database.
Target = str | Namespace


def resolve_namespace(spark: SparkSession, target: Target) -> Namespace:
    """Resolve a target to a :class:`Namespace`."""
    return Namespace(spark, target) if isinstance(target, str) else target


def _derive_database_name(path: str) -> str:
    prefix = re.sub(r"[^a-z]+", "_", path.rpartition("/")[2].partition("-")[0].lower())
    return (
        f"{prefix.strip('_')[:24] or 'tables'}_{sha256(path.encode()).hexdigest()[:10]}"
    )
