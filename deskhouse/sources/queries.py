"""Load the archived extracts of each format into a scratch landing zone and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from deskhouse.domain import KNOWN_HEADERS, SOURCE_COLUMNS
from deskhouse.operators.frames import repartition_if_small, union_all
from deskhouse.sources.archive import read_table, restore_files, restored_file_id
from deskhouse.sources.csv_extracts import validate_csv_structure, screen_csv
from deskhouse.sources.csv_files import screen_csv_files
from deskhouse.sources.json_extracts import screen_json
from deskhouse.sources.landing import REASON, LandingZone, with_short_names
from deskhouse.sources.workbooks import screen_workbooks
from deskhouse.storage.listing import list_files, tune_for_small_files
from deskhouse.storage.scratch import scratch_folder


def landing_normalize_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed spreadsheet rows and return them as strings, with nulls for empty cells."""
    zone = _scratch_landing_zone(spark)
    zone.land(
        repartition_if_small(read_table(spark, data_dir, "incident_sheet_rows")).drop(
            "landed_at"
        )
    )
    return with_short_names(zone.read()).select(*SOURCE_COLUMNS, "source_file")


def landing_convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident rows of all readable workbooks, with workbook ID and row number."""
    zone = _scratch_landing_zone(spark)
    workbooks_df = read_table(spark, data_dir, "incident_workbooks")
    zone.receive(
        screen_workbooks(workbooks_df.select("workbook_id", "source_file", "content"))
    )
    return with_short_names(zone.read()).select(
        col("workbook_id").cast("bigint"), col("sheet_row").cast("int"), *KNOWN_HEADERS
    )


def landing_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV extracts from an uploads folder and return the valid records of accepted files."""
    zone = _scratch_landing_zone(spark)
    restore_files(
        read_table(spark, data_dir, "incident_csv_files"), zone.uploads_folder, "csv"
    )
    with tune_for_small_files(spark):
        validated_df = screen_csv_files(spark, list_files(spark, zone.uploads_folder))
        zone.receive(
            validated_df.withColumn("file_id", restored_file_id("source_file"))
        )
    return with_short_names(zone.read()).select(
        col("file_id").cast("bigint"), *KNOWN_HEADERS
    )


def landing_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV extract can be loaded and how many of its records are valid."""
    extracts_df = read_table(spark, data_dir, "incident_csv_files")
    return validate_csv_structure(extracts_df.select("file_id", "content"))


def landing_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per JSON line, with parsed values if accepted and nulls if rejected."""
    zone = _scratch_landing_zone(spark)
    lines_df = repartition_if_small(read_table(spark, data_dir, "incident_json_lines"))
    zone.receive(screen_json(lines_df.select("line_id", "source_file", "payload")))
    result_dfs = [
        with_short_names(zone.read()).withColumn("accepted", lit(True)),
        zone.read_refused().select("line_id", lit(False).alias("accepted")),
    ]
    typed_dfs = [
        df.withColumn("line_id", col("line_id").cast("bigint")) for df in result_dfs
    ]
    return union_all(typed_dfs).select("line_id", "accepted", *KNOWN_HEADERS)


def landing_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that landing would reject, by extract and reason, to report to producers."""
    readers = {
        "workbook": (screen_workbooks, "incident_workbooks"),
        "csv": (screen_csv, "incident_csv_files"),
        "json": (screen_json, "incident_json_lines"),
    }
    validated_df = union_all(
        validate(read_table(spark, data_dir, table)).select(
            lit(source_format).alias("source_format"), "source_file", REASON
        )
        for source_format, (validate, table) in readers.items()
    )
    counts_df = validated_df.groupBy(validated_df.columns).agg(
        count(REASON).alias("refused")
    )
    return counts_df.filter(col("refused") > 0)


def _scratch_landing_zone(spark: SparkSession) -> LandingZone:
    return LandingZone(spark, scratch_folder(spark, "landing"))
