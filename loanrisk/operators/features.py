"""Feature encoding for raw loans: one double column per feature, in feature vector order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES, FEATURE_SETS, MIXED20, FeatureSet
from loanrisk.functions.columns import alias_columns, all_not_null
from loanrisk.functions.split import split_by_id
from loanrisk.functions.status import NO_LABEL, is_history
from loanrisk.operators.cleaning import parse_feature, with_usability_flags
from loanrisk.operators.cohorts import get_open_loans
from loanrisk.operators.frames import create_small_df, filter_without_pushdown
from loanrisk.operators.vocabulary import Vocabulary

PassthroughColumns = Sequence[str | Column]


def encode(
    loans: DataFrame,
    vocabulary: Vocabulary,
    features: Sequence[str],
    keep: PassthroughColumns = ("id",),
) -> DataFrame:
    """Return the ``keep`` columns and encoded features of every row. Missing or invalid features are null."""
    encoded_df = vocabulary.with_codes(
        loans, [name for name in features if name in CATEGORIES]
    )
    feature_exprs = {
        name: (
            F.expr(f"double({name}_code)")
            if name in CATEGORIES
            else parse_feature(name)
        )
        for name in features
    }
    return encoded_df.select(*keep, *alias_columns(feature_exprs))


def has_features(feature_set: FeatureSet) -> Column:
    """Return a condition that is true when every encoded feature in the set is non-null."""
    return all_not_null(feature_set.features)


def filter_complete_rows(encoded_df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Drop encoded rows with a null in any feature of the set."""
    return filter_without_pushdown(encoded_df, has_features(feature_set))


def get_labelled_history(loans: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``label`` to the raw historical loans and drop those whose outcome has no label."""
    return filter_without_pushdown(
        vocabulary.with_label(loans.where(is_history())), F.col("label") != NO_LABEL
    )


def build_history_features(
    loans: DataFrame,
    vocabulary: Vocabulary,
    feature_set: FeatureSet,
    keep: PassthroughColumns = ("id",),
) -> DataFrame:
    """Return the label and features of historical loans that have every feature in the set."""
    encoded_df = encode(
        get_labelled_history(loans, vocabulary),
        vocabulary,
        feature_set.features,
        [*keep, "label"],
    )
    return filter_complete_rows(encoded_df, feature_set)


def build_open_loan_features(
    loans: DataFrame,
    vocabulary: Vocabulary,
    feature_set: FeatureSet = MIXED20,
    keep: PassthroughColumns = ("id",),
) -> DataFrame:
    """Return the features of open loans that have every feature in the set, with ``label`` set to -1."""
    encoded_df = encode(
        get_open_loans(loans),
        vocabulary,
        feature_set.features,
        [*keep, F.lit(NO_LABEL).alias("label")],
    )
    return filter_complete_rows(encoded_df, feature_set)


def assign_splits(
    loans: DataFrame,
    vocabulary: Vocabulary,
    feature_sets: Sequence[FeatureSet] = FEATURE_SETS,
) -> DataFrame:
    """Return the id, label and train/test split of each feature set's usable rows, in a single pass."""
    flagged_df = with_usability_flags(
        get_labelled_history(loans, vocabulary), feature_sets
    ).withColumn("split", split_by_id())
    unpivoted_df = flagged_df.unpivot(
        ["id", "label", "split"],
        [fs.name for fs in feature_sets],
        "feature_set",
        "usable",
    )
    return unpivoted_df.where("usable").select("feature_set", "id", "label", "split")


def describe_slots(
    vocabulary: Vocabulary, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Return the metadata tree models use for each feature vector slot: nominal flag, arity and max bins."""
    rows = []
    for feature_set in feature_sets:
        arities = feature_set.arities(vocabulary.sizes)
        max_bins = feature_set.max_bins(vocabulary.sizes)
        for slot, feature in enumerate(feature_set.features):
            rows.append(
                (
                    feature_set.name,
                    slot,
                    feature,
                    feature in arities,
                    arities.get(feature),
                    max_bins,
                )
            )
    schema = "feature_set string, slot int, feature string, nominal boolean, arity int, max_bins int"
    return create_small_df(vocabulary.table.sparkSession, rows, schema)
