"""Export the awards as CSV with a header, which a later rebuild can read back losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurelmart import filesystem, schemas, scratch
from laurelmart.operators.rows import conform_to_schema, observe_metrics
from laurelmart.reporting import Report, report_metrics
from laurelmart.sources.csv import read_awards_csv, write_csv
from laurelmart.sources.inputs import Inputs

# Empty marker file that identifies a directory as an export, which the next export may safely replace.
EXPORT_MARKER = "_AWARD_EXPORT"


def export_awards(awards: DataFrame, output_dir: str) -> Report:
    """Replace ``output_dir`` with a full export of ``awards``, giving scheduled loads a stable path.

    Files are written to a sibling staging directory and moved into place once complete. The previous export
    is backed up to the path reported as ``earlier``. Raises FileExistsError if an existing path is not an export.
    """
    spark = awards.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    export_id = uuid.uuid4().hex
    backup_dir = (
        f"{output_dir}.before-{export_id}"
        if filesystem.exists(spark, output_dir)
        else None
    )
    if backup_dir and not filesystem.exists(spark, f"{output_dir}/{EXPORT_MARKER}"):
        raise FileExistsError(f"{output_dir} is there, and is not an earlier export")
    staging_dir = f"{output_dir}.draft-{export_id}"
    observed_awards, observation = observe_metrics(
        conform_to_schema(awards, schemas.RAW_AWARDS), rows_written=F.count("*")
    )
    write_csv(observed_awards, staging_dir, schemas.STANDARD_HEADER)
    filesystem.create_text(spark, f"{staging_dir}/{EXPORT_MARKER}", "")
    if backup_dir:
        filesystem.move(spark, output_dir, backup_dir)
    filesystem.move(spark, staging_dir, output_dir)
    return report_metrics(
        "award export", **observation.get, folder=output_dir, earlier=backup_dir
    )


def awards_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw awards as CSV with a header and read them back."""
    report = export_awards(
        Inputs(spark, data_dir).raw_awards, scratch.new_scratch_path(spark, "export")
    )
    return read_awards_csv(spark, report["folder"])
