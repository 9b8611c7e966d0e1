"""Readers and writers for lossless round trips through CSV files with headers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laurelmart import schemas
from laurelmart.scratch import stage

# Limit file size: fields may contain line breaks, so a file cannot be split across tasks.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one quoted or unquoted field. Possessive quantifiers prevent stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def write_csv(df: DataFrame, folder: str, header: Sequence[str]) -> None:
    """Write ``df`` as CSV to a new folder, with nulls as empty fields and empty strings as ``""``."""
    df.toDF(*header).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    header: Sequence[str],
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files into ``schema``. The read fails if a file's header does not match ``header``.

    Set ``single_line`` if fields are guaranteed to have no line breaks, so files can be split across tasks.
    """
    file_schema = schemas.rename_fields(
        schema, dict(zip(schema.names, header, strict=True))
    )
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS,
        multiLine=not single_line,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark also reads "" as null unless nullValue is set to another string.
        nullValue=uuid.uuid4().hex,
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths)).toDF(
        *schema.names
    )


def read_awards_csv(
    spark: SparkSession, paths: str | Sequence[str], single_line: bool = False
) -> DataFrame:
    """Read award files with the standard header as 14 string columns."""
    return read_csv(
        spark, paths, schemas.RAW_AWARDS, schemas.STANDARD_HEADER, single_line
    )


def stage_if_csv(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet for cheaper rereads if it has a CSV source; otherwise return it unchanged."""
    plan_leaves = (
        df._jdf.queryExecution().analyzed().collectLeaves().mkString("").splitlines()
    )
    return stage(df) if any(leaf.endswith(" csv") for leaf in plan_leaves) else df


def read_csv_inferred(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all values."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=not single_line, inferSchema=True, enforceSchema=False
    ).csv(path)


def split_record(line: Column) -> Column:
    """Split ``line`` into fields, keeping quotes; null if the quoting is malformed. Unquoted lines take a fast path."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_record`. An unquoted empty field becomes null."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).when(field != "", field)
