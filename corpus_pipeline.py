"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a Spark session, the previous stage's output and the data directory. Its output is written to
the session's shared directory and read back, so losing an executor recomputes at most part of one stage. See the
operator each stage calls for how it handles nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import drop_contaminated
from loanrisk.llm.jobs import read_table
from loanrisk.llm.lines import drop_repeated_lines
from loanrisk.llm.minhash import drop_near_duplicates
from loanrisk.llm.mixing import cyclic_weights, sample_mix
from loanrisk.llm.quality import drop_low_quality
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.runtime.workspace import new_folder_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using a classifier fitted on ``docs``."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), drop documents with no lines left and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with any item in the data directory's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2, 3. ``epoch`` indexes a document's copies."""
    return sample_mix(docs, cyclic_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Scratch tables are deleted after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_folder_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        HadoopFileSystem(spark, stage_path).remove_on_exit(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
