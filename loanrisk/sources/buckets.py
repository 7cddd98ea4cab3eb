"""Loan tables bucketed by id to avoid a shuffle when joining on id."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanrisk.operators.joins import hot_fingerprints
from loanrisk.runtime.files import HadoopFileSystem

SALT_COLUMN = "id_salt"


class SaltedBuckets(NamedTuple):
    """Bucketing spec on id and salt. The salt spreads hot keys across ``n_buckets`` and is 0 for all other ids."""

    n_buckets: int
    hot_fingerprints: list[int]

    @classmethod
    def suiting(cls, df: DataFrame) -> SaltedBuckets:
        return cls(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            hot_fingerprints(df, "id"),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the salt column and repartition to one partition per bucket."""
        salted_df = df.withColumn(SALT_COLUMN, F.spark_partition_id() % self._n_salts())
        return salted_df.repartition(self.n_buckets, "id", SALT_COLUMN)

    def reach(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every possible salt value of its id, for joining to the stored rows."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._n_salts() - 1))
        )

    def write(self, df: DataFrame, folder: str) -> None:
        path = HadoopFileSystem(df.sparkSession, folder).uri(folder)
        with _temporary_table_name(df.sparkSession) as table_name:
            df.write.bucketBy(self.n_buckets, "id", SALT_COLUMN).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY (id, {SALT_COLUMN}) INTO {self.n_buckets} BUCKETS"
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} {table_ddl} LOCATION :folder",
                {"folder": HadoopFileSystem(spark, folder).uri(folder)},
            )
            return spark.table(table_name)

    def _n_salts(self) -> Column:
        return F.when(
            F.xxhash64("id").isin(self.hot_fingerprints), self.n_buckets
        ).otherwise(1)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it preserves the files.
    """
    table_name = f"loanrisk_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
