"""Jobs that split loans into two segments using unsupervised clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import CORE4
from loanrisk.functions.status import NO_LABEL, STATUS, is_late
from loanrisk.models.segments import N_SEGMENTS, Segmentation
from loanrisk.operators.features import build_history_features, build_open_loan_features
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.plans.features import features_core4
from loanrisk.runtime.workspace import materialize
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster historical loans by debt ratio, amounts and income. Segment 0 is the larger cluster."""
    features_df = materialize(features_core4(spark, data_dir).drop("label"))
    segment = (
        F.lit(0) if features_df.isEmpty() else Segmentation.fit(features_df).segment()
    )
    return features_df.withColumn("segment", segment)


def segment_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the segmentation, then return each segment's centroid and historical, late and open loan counts."""
    loans_df = read_loans(spark, data_dir)
    vocabulary = Vocabulary.learn(loans_df, [STATUS])
    history_df = materialize(
        build_history_features(loans_df, vocabulary, CORE4, keep=[])
    )
    model = Segmentation.fit(history_df)
    if len(model.centres) < N_SEGMENTS:
        raise ValueError(
            "all past loans have the same features, so there are no segments to tell apart"
        )
    store = Store(spark, output)
    with store.update() as draft:
        model.save(draft)

    saved_model = Segmentation.load(store.current())
    is_historical = F.col("label") != NO_LABEL
    counts_df = (
        history_df.unionByName(
            build_open_loan_features(loans_df, vocabulary, CORE4, keep=[])
        )
        .groupBy(saved_model.segment().alias("segment"))
        .agg(
            F.count_if(is_historical).alias("n_history"),
            F.count_if(is_late()).alias("n_late"),
            F.count_if(~is_historical).alias("n_open"),
        )
    )
    centroid = F.lit(saved_model.centres)[F.col("segment")]
    centroid_columns = (
        centroid[index].alias(name) for index, name in enumerate(saved_model.features)
    )
    return counts_df.select(
        "segment", *centroid_columns, "n_history", "n_late", "n_open"
    )
