"""Read a single CSV table of any size, in parallel where its quoting allows splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from epipanel.functions.columns import column
from epipanel.functions.numeric import parse_number

# Null markers commonly written by spreadsheets, databases and statistics packages.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
)

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
# Matches a line of complete fields, quoted or unquoted, followed by one with an unclosed quote.
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
_TYPE_INFERENCE_ORDER = ("int", "long", "double", "string")


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Read a CSV file or directory with a header row, converting ``null_values`` to null.

    A first pass scans all lines for quoted line breaks. Multiline mode is enabled only if one is
    found, since it makes files unsplittable (one task per file). With ``infer_types``, a second
    pass detects numeric columns; otherwise all columns remain strings.
    """
    unclosed_lines = spark.read.text(path).filter(F.col("value").rlike(_ENDS_IN_QUOTES))
    df = spark.read.csv(
        path,
        header=True,
        multiLine=not unclosed_lines.isEmpty(),
        escape='"',
        enforceSchema=False,
    )
    cols = {name: column(name) for name in df.columns}
    df = df.withColumns(
        {name: when(~col.isin(*null_values), col) for name, col in cols.items()}
    )
    return _infer_numeric_types(df) if infer_types and cols else df


def _infer_numeric_types(df: DataFrame) -> DataFrame:
    def infer_type_index(name: str):
        col = column(name)
        casts = [col.try_cast("int"), col.try_cast("long"), parse_number(col), col]
        return F.max(coalesce(*(when(x.isNotNull(), i) for i, x in enumerate(casts))))

    type_indices = zip(df.columns, df.agg(*map(infer_type_index, df.columns)).first())
    dtypes = {
        name: _TYPE_INFERENCE_ORDER[i] for name, i in type_indices if i is not None
    }
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in dtypes.items()}
    )
