"""Ingest delivered award CSV files, validating each line separately so a malformed line cannot corrupt others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.numbers import DECIMAL_TEXT, integer_or_null
from laurelmart.operators.joins import lookup_join
from laurelmart.operators.rows import union_by_name
from laurelmart.operators.sizes import repartition_for_parsing
from laurelmart.reporting import Report, report_metrics
from laurelmart.schemas import AWARD_COLUMNS, STANDARD_HEADER
from laurelmart.scratch import stage
from laurelmart.session import run_concurrently
from laurelmart.sources import csv
from laurelmart.sources.inputs import Inputs
from laurelmart.sources.warehouse import Table, Warehouse

DELIVERED_AWARDS = Table(
    "delivered_awards",
    schemas.schema(
        schemas.select_fields(schemas.AWARD_CSV_LINES, ["file_name", "line_no"]),
        schemas.RAW_AWARDS,
    ),
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    schemas.schema(schemas.AWARD_CSV_LINES, reason=schemas.STRING),
    sparse=True,
)
DELIVERY_REPORT = Table(
    "delivery_report",
    schemas.schema(
        file_name=schemas.STRING,
        lines_read=schemas.BIGINT,
        lines_kept=schemas.BIGINT,
        lines_skipped=schemas.BIGINT,
        lines_quarantined=schemas.BIGINT,
    ),
)

# Matches the standard header with an optional BOM. In Java, (?i) ignores case for ASCII letters only.
HEADER_PATTERN = rf"(?i)\A\x{{FEFF}}?{','.join(STANDARD_HEADER)}\z"

QUARANTINE_REASONS = ("file_without_header", "malformed_line")

# Candidate column types, narrowest first.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line in a ``verdict`` column: ``record``, ``skipped`` or a quarantine reason.

    Files that do not start with the standard header are rejected entirely. In all other files,
    headers and empty lines are skipped wherever they appear.
    """
    text = F.col("line_text")
    valid_files = stage(
        lines.filter((F.col("line_no") == 1) & text.rlike(HEADER_PATTERN)).select(
            "file_name"
        )
    )
    line_status = (
        F.when(F.col("accepted").isNull(), "file_without_header")
        .when((text == "") | text.rlike(HEADER_PATTERN), "skipped")
        .when(F.array_size(csv.split_record(text)) == len(AWARD_COLUMNS), "record")
        .otherwise("malformed_line")
    )
    flagged_lines = lookup_join(
        repartition_for_parsing(lines),
        valid_files.withColumn("accepted", F.lit(True)),
        ["file_name"],
        "left",
    )
    return flagged_lines.select(*lines.columns, line_status.alias("verdict"))


def extract_records(classified_lines: DataFrame) -> DataFrame:
    """Parse each record line into its 14 string fields, keeping the file name and line number."""
    return (
        classified_lines.filter(F.col("verdict") == "record")
        .withColumn("fields", csv.split_record(F.col("line_text")))
        .select(
            "file_name",
            "line_no",
            *(
                csv.unquote_field(F.col("fields")[index]).alias(name)
                for index, name in enumerate(AWARD_COLUMNS)
            ),
        )
    )


def _count_lines_per_file(
    lines: DataFrame, records: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count lines per file for the delivery report, reading only the ``file_name`` column of each input."""
    dfs_by_metric = {
        "lines_read": lines,
        "lines_kept": records,
        "lines_quarantined": quarantined,
    }
    return (
        union_by_name(
            *(
                df.select("file_name", F.lit(1).alias(name))
                for name, df in dfs_by_metric.items()
            )
        )
        .groupBy("file_name")
        .agg(*(F.count(name).alias(name) for name in dfs_by_metric))
        .withColumn(
            "lines_skipped",
            F.col("lines_read") - F.col("lines_kept") - F.col("lines_quarantined"),
        )
    )


def ingest_deliveries(warehouse: Warehouse, lines: DataFrame) -> Report:
    """Write the valid records in ``lines``, the quarantined lines and the per-file line counts."""
    classified_lines = classify_lines(lines)
    quarantined = classified_lines.filter(
        F.col("verdict").isin(*QUARANTINE_REASONS)
    ).withColumnRenamed("verdict", "reason")
    with warehouse.change() as txn:
        record_count, quarantined_count = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(DELIVERED_AWARDS, extract_records(classified_lines)),
            lambda: txn.replace(QUARANTINED_LINES, quarantined),
        )
        line_counts = _count_lines_per_file(
            lines, txn.read(DELIVERED_AWARDS), txn.read(QUARANTINED_LINES)
        )
        file_count = txn.replace(DELIVERY_REPORT, line_counts)
    return report_metrics(
        "delivery ingest",
        files=file_count,
        lines_kept=record_count,
        lines_quarantined=quarantined_count,
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each file and award column."""

    def infer_type_index(value: Column) -> Column:
        type_index = (
            F.when(integer_or_null(value).isNotNull(), INFERRED_TYPES.index("integer"))
            .when(value.rlike(DECIMAL_TEXT), INFERRED_TYPES.index("decimal"))
            .otherwise(INFERRED_TYPES.index("text"))
        )
        return F.when(value != "", type_index)

    return (
        records.select(
            "file_name", F.posexplode(F.array(*AWARD_COLUMNS)).alias("place", "value")
        )
        .withColumn("width", infer_type_index(F.col("value")))
        .groupBy("file_name", "place")
        .agg(
            F.zeroifnull(F.max("width")).alias("widest"),
            F.count("width").alias("filled_values"),
        )
        .select(
            "file_name",
            F.lit(list(AWARD_COLUMNS))[F.col("place")].alias("column_name"),
            F.lit(list(INFERRED_TYPES))[F.col("widest")].alias("inferred_type"),
            "filled_values",
        )
    )


def awards_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files and return the valid records. Invalid files and lines are quarantined."""
    warehouse = Warehouse.fresh(spark)
    ingest_deliveries(warehouse, Inputs(spark, data_dir).award_csv_lines)
    return warehouse.read(DELIVERED_AWARDS)


def awards_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types, to show where IDs or ranks arrive as decimals or text."""
    return infer_types(
        extract_records(classify_lines(Inputs(spark, data_dir).award_csv_lines))
    )
