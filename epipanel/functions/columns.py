"""Helpers for safely referencing columns whose names come from the data or the caller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column called ``name``, even if the name contains dots or backticks."""
    return col(quoted(name))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def format_sql_expr(template: str, **columns: str) -> Column:
    """Build a SQL expression by substituting the quoted ``columns`` into ``template``.

    Use this for expressions repeated across many columns: the JVM parses the SQL in a single
    call, whereas each ``Column`` operation needs its own Py4J round trip.
    """
    return expr(template.format(**{key: quoted(name) for key, name in columns.items()}))
