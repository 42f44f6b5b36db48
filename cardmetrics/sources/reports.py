"""Declared schemas of the processor reports and readers for them.

Every report column arrives as text (the reports are CSV exports); typing is
done in staging, never by inference at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of the acceptance report as the processor documents it.
ACCEPTANCE_COLUMNS = (
    "external_ref", "status", "source", "ref", "date_time", "state",
    "cvv_provided", "amount", "country", "currency", "rates",
)
# Column order of the chargeback report as the processor documents it.
CHARGEBACK_COLUMNS = ("external_ref", "status", "source", "chargeback")
# Columns every later delivery carries after the report columns.
DELIVERY_COLUMNS = ("delivery_id", "received_at")


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


ACCEPTANCE_SCHEMA = text_schema(ACCEPTANCE_COLUMNS)
CHARGEBACK_SCHEMA = text_schema(CHARGEBACK_COLUMNS)
_DELIVERY_FIELDS = [
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
]
ACCEPTANCE_UPDATES_SCHEMA = T.StructType(list(ACCEPTANCE_SCHEMA.fields) + _DELIVERY_FIELDS)
CHARGEBACK_UPDATES_SCHEMA = T.StructType(list(CHARGEBACK_SCHEMA.fields) + _DELIVERY_FIELDS)

SCHEMAS = {
    "acceptance_report": ACCEPTANCE_SCHEMA,
    "chargeback_report": CHARGEBACK_SCHEMA,
    "acceptance_updates": ACCEPTANCE_UPDATES_SCHEMA,
    "chargeback_updates": CHARGEBACK_UPDATES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A report's header or column types differ from the documented ones."""


def check_columns(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail unless ``df`` has exactly the documented columns, in order, with their types.

    Only the schema is inspected, so no data is read.
    """
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, found {got}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one report stored as Parquet under ``data_dir`` and verify its columns."""
    return check_columns(spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name)


def read_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, data_dir, "acceptance_report")


def read_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, data_dir, "chargeback_report")


def read_acceptance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, data_dir, "acceptance_updates")


def read_chargeback_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(spark, data_dir, "chargeback_updates")


# Read-side marker for NULL text: only an empty unquoted field is NULL, a quoted "" stays an empty text.
_NO_NULL_TEXT = "\u0000"


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header, all columns as text; an empty unquoted field is NULL.

    ``enforceSchema=false`` makes Spark compare the file header with the
    declared names and fail on a mismatch; ``escape='"'`` keeps JSON fields with
    doubled quotes whole; FAILFAST rejects rows with the wrong field count. Quoted
    line breaks keep Spark from splitting a file, so a large export should come as
    many files in one folder.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NO_NULL_TEXT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as a headed CSV that :func:`read_csv_report` reads back unchanged.

    Blanks are written as they are, an empty text as a quoted "" and NULL as an
    empty field, so the two stay distinct.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
