"""Readers that load landing directories as DataFrames with one row per downloaded file.

Files are stored in one subdirectory per owner, named ``42`` or ``owner_id=42``. All other files default to owner 0,
which supports single-user setups.

A file's ID combines its modification time and path. It is stable across runs, as required by jobs that track processed
files, and changes when the file is downloaded again. When timestamps tie, the path that sorts last counts as newer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_OWNER_ID = 0
HTTP_OK = 200
_OWNER_FOLDER_PATTERN = r"/(?:owner_id=)?(-?[0-9]+)/[^/]*\z"


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded reports using the ``report_files`` table schema."""
    return _read_landed_files(spark, path, "*").withColumnRenamed("text", "csv_text")


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved ``.json`` response bodies using the ``ledger_responses`` table schema."""
    return _read_landed_files(spark, path, "*.json").select(
        F.col("file_id").alias("response_id"),
        "owner_id",
        F.col("modified_at").alias("fetched_at"),
        F.lit(None).cast("date").alias("since_date"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("text").alias("json_text"),
    )


def _read_landed_files(spark: SparkSession, path: str, glob_pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    owner_id = F.regexp_extract("path", _OWNER_FOLDER_PATTERN, 1).try_cast("bigint")
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
    )
    return files.select(
        F.concat_ws(" ", modified_at.cast("string"), "path").alias("file_id"),
        F.coalesce(owner_id, F.lit(DEFAULT_OWNER_ID)).alias("owner_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        modified_at.alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )
