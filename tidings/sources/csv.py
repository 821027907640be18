"""CSV corpora and the cleaned-post CSV that the stream writes.

Readers never rely on ``inferSchema`` where the schema is known, keep edge
spaces, and take the header setting explicitly (the first line is data unless
``header=True``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Schema of the labelled corpus as its headerless CSV files are read.
CORPUS_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("dontknow", StringType(), True),
        StructField("str_target", StringType(), True),
        StructField("text", StringType(), True),
    ]
)

# Column names of the rated corpus, by position.
RATED_COLUMNS = ("target", "id", "date", "flag", "user", "text")

# Cleaned posts are written with every field quoted; null is written as this
# token so it stays distinct from the empty string.  The cleaner leaves only
# ASCII letters, digits, commas and spaces, so the token cannot be a value.
NULL_TOKEN = "\\N"

# Reading plain CSV: an unquoted empty field is null and a quoted empty field
# ("") is the empty string.  Spark returns its nullValue for unquoted empty
# fields, so nullValue is set to a character that text never holds rather than
# to the empty string, which would also swallow quoted empty strings.
_EMPTY_IS_DISTINCT = {"nullValue": "\u0000", "emptyValue": ""}

CLEANED_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str, names: tuple[str, ...], header: bool = False, multi_line: bool = False) -> DataFrame:
    """Headerless CSV with column types inferred from the data (an extra pass
    over the files), columns named by position."""
    df = (
        spark.read.option("header", header)
        .option("inferSchema", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**_EMPTY_IS_DISTINCT)
        .csv(path)
    )
    return df.toDF(*names)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType = CORPUS_SCHEMA, header: bool = False, multi_line: bool = True) -> DataFrame:
    """CSV with a fixed nullable schema; a field that does not parse as its type
    becomes null and its row is kept (permissive mode)."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**_EMPTY_IS_DISTINCT)
        .csv(path)
    )


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned-post CSV written by the stream, read by its header; every
    column stays a string (ids made only of digits included)."""
    return spark.read.options(**CLEANED_CSV_OPTIONS).csv(path)


def read_csv_indexed(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """A headed CSV whose first column is a row index, not a feature; it is kept
    as the key column (renamed to ``key`` when given), with types inferred."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, key) if key else df
