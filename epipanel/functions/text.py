"""Column expressions for parsing timestamps and CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::\d\d)?)\z"

# RFC 4180. Possessive quantifiers keep matching to linear time and constant stack space.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_NOT_BLANK = r"(?=[ \t]*+[^\r\n])"
_RECORD = rf"{_NOT_BLANK}{_FIELD}(?:,{_FIELD})*+"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset or ``Z``. Return null for other formats."""
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp"))


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records, skipping blank lines and preserving quoted line breaks."""
    return regexp_extract_all(content, lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields.

    ``from_csv`` is unsuitable because it needs the schema at planning time, and each file here
    has its own header.
    """
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
