"""Readers for the Parquet tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanrisk.schema import FEED_SCHEMA, SCORE_SCHEMA

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
MAX_BATCH_BYTES = 64 * 2**30


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book. Ids may be duplicated, and any other column may be null or invalid."""
    return spark.read.parquet(f"{data_dir}/loans.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan change feed, including late-arriving and duplicate records."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/loan_feed.parquet")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read risk scores from external scorecards. A higher score means a higher risk of delinquency."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{data_dir}/bureau_scores.parquet")


def read_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external scorecards, each with the cutoff at or above which it classifies a loan as late."""
    return spark.read.parquet(f"{data_dir}/scorecards.parquet")


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan change feed as a file stream."""
    return _stream_table(spark, data_dir, "loan_feed", FEED_SCHEMA)


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external scores as a file stream."""
    return _stream_table(spark, data_dir, "bureau_scores", SCORE_SCHEMA)


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files under a path as a file stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    # The file stream source rejects a plain path to a single file but accepts a glob that matches it.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", schema)
