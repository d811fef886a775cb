"""Pass input columns through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

_PREFIX = "given:"


def stash_columns(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Stash all input columns under a reserved prefix and add the operator's working columns."""
    return rows.select(
        *(_quoted_col(name).alias(_PREFIX + name) for name in rows.columns),
        *working_cols
    )


def given(name: str) -> Column:
    """Return a stashed column by its original name."""
    return _quoted_col(_PREFIX + name)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the stashed columns and append ``results``, replacing columns of the same name."""
    names = [
        name.removeprefix(_PREFIX) for name in rows.columns if name.startswith(_PREFIX)
    ]
    columns = {name.lower(): (name, given(name)) for name in names}
    columns.update({name: (name, value) for name, value in results.items()})
    # Rename after the select, or a result could resolve an input column instead of a working one.
    selected = rows.select(
        *(value.alias(_PREFIX + name) for name, value in columns.values())
    )
    return selected.toDF(*(name for name, _ in columns.values()))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
