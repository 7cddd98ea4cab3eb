"""Jobs that compare algorithms, feature sets and hyperparameters on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import FEATURE_SETS, MIXED20, NUMERIC13, FeatureSet
from loanrisk.functions.metrics import CONFUSION, f1
from loanrisk.functions.split import TRAIN_FRACTION, is_id_in_sample, fold
from loanrisk.functions.values import issue_year
from loanrisk.models.base import Classifier, TrainingSet
from loanrisk.models.comparison import (
    MODEL_KEY,
    confusion_by_model,
    flag_first_row,
    metrics_by_threshold,
)
from loanrisk.models.inspection import accuracy_by_depth
from loanrisk.models.persistence import (
    VOCABULARY,
    load_vocabulary,
    save_classifier,
    save_vocabulary,
)
from loanrisk.models.training import ALGORITHMS, Examples
from loanrisk.models.trees import DecisionTree
from loanrisk.operators.frames import union_all
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.runtime.session import run_concurrently
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans

FOLDS = 3
DEPTHS = (3, 5, 7, 9)

# Fraction of all ids used for fitting in the depth search. The rest of the training split is the validation set.
FIT_SHARE = 0.5

_COUNT_COLUMNS = ("n_test", "n_test_late", *CONFUSION)


def model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit three algorithms on three feature sets and publish their holdout ``metrics`` by threshold."""
    examples = Examples.from_loans(read_loans(spark, data_dir)).written()
    confusion_counts = confusion_by_model(examples.test.rows, examples.train.fit_all())
    return (
        Store(spark, output)
        .publish(metrics=metrics_by_threshold(confusion_counts))
        .read("metrics")
    )


def cross_validated_comparison(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate each algorithm on the 20-feature set to check whether performance gaps hold across folds."""
    examples = Examples.from_loans(read_loans(spark, data_dir)).written()

    def evaluate_fold(fold_id: int) -> DataFrame:
        is_test = fold(folds, examples.drawn) == fold_id
        models = examples.where(~is_test).fit_all([MIXED20])
        return confusion_by_model(
            examples.where(is_test).complete(MIXED20), models
        ).withColumn("fold", F.lit(fold_id))

    results = union_all(run_concurrently(spark, evaluate_fold, range(folds)))
    return results.select(
        "algorithm", "fold", "n_train", *_COUNT_COLUMNS, f1().alias("f1")
    )


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier issue years and test on the latest one to simulate a production forecast."""
    year = F.col("year")
    examples = Examples.from_loans(
        read_loans(spark, data_dir), keep=[issue_year("issue_d").alias("year")]
    ).written()
    (test_year,) = examples.complete(MIXED20).agg(F.max(year)).first()
    models = examples.where(year < test_year).fit_all([MIXED20])
    results = confusion_by_model(
        examples.where(year == test_year).complete(MIXED20), models
    )
    return results.select(
        "algorithm", F.lit(test_year).alias("test_year"), "n_train", *_COUNT_COLUMNS
    )


def tree_depth_search(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Tune the forecasting tree's maximum depth on the validation set to avoid test set leakage."""
    examples = Examples.from_loans(read_loans(spark, data_dir))
    in_fit_set = is_id_in_sample(FIT_SHARE)
    in_train_set = is_id_in_sample(TRAIN_FRACTION)
    deepest_tree = examples.where(in_fit_set).fit(
        partial(DecisionTree.fit, max_depth=max(depths))
    )
    splits = {
        "fit": in_fit_set,
        "validation": in_train_set & ~in_fit_set,
        "test": ~in_train_set,
    }
    accuracies = accuracy_by_depth(
        deepest_tree, examples.complete(MIXED20), splits, depths
    )
    return flag_first_row(
        accuracies,
        "chosen",
        lambda row: (-(row.validation_accuracy or 0), row.max_depth),
    )


def continue_comparison(
    loans: DataFrame, output: str, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Fit the models not yet published in ``output`` and return results for every model in the comparison.

    Each model is published with its metrics in its own directory as soon as it finishes, so an
    interruption loses only the fits in progress. ``attempt`` records which call fitted a model. All attempts
    reuse the vocabulary from the first.
    """
    spark = loans.sparkSession
    stores = {
        (feature_set, model_class): Store(
            spark, f"{output}/models/{feature_set.name}/{model_class.algorithm}"
        )
        for feature_set, model_class in product(feature_sets, ALGORITHMS)
    }
    pending = {
        model_key: store
        for model_key, store in stores.items()
        if "metrics" not in store.current()
    }
    if pending:
        with Store(spark, output).update() as txn:
            attempt = txn.notes["attempts"] = txn.notes.get("attempts", 0) + 1
            if VOCABULARY not in txn:
                save_vocabulary(txn, Vocabulary.learn(loans))
        _fit_and_publish_models(
            Examples.from_loans(loans, feature_sets, load_vocabulary(txn)).written(),
            pending,
            attempt,
        )
    return union_all(store.read("metrics") for store in stores.values()).select(
        *MODEL_KEY, "attempt", *_COUNT_COLUMNS
    )


def _fit_and_publish_models(
    examples: Examples,
    stores: Mapping[tuple[FeatureSet, type[Classifier]], Store],
    attempt: int,
) -> None:
    spark = examples.rows.sparkSession

    def fit_and_publish(training_set: TrainingSet, algorithm: type[Classifier]) -> None:
        model = algorithm.fit(training_set)
        metrics = confusion_by_model(examples.test.complete(model.feature_set), [model])
        with stores[training_set.feature_set, algorithm].update() as txn:
            save_classifier(txn, "model", model)
            txn.replace("metrics", metrics.withColumn("attempt", F.lit(attempt)))

    def fit_pending_models(training_set: TrainingSet) -> None:
        algorithms = [
            algorithm
            for feature_set, algorithm in stores
            if feature_set == training_set.feature_set
        ]
        run_concurrently(spark, partial(fit_and_publish, training_set), algorithms)

    run_concurrently(
        spark,
        partial(examples.fit, fit_pending_models),
        {feature_set for feature_set, _ in stores},
    )


def resume_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the comparison on ``numeric13``, then resume it for all feature sets without refitting any model."""
    output_dir = Store(spark, output).root
    continue_comparison(read_loans(spark, data_dir), output_dir, [NUMERIC13])
    return continue_comparison(read_loans(spark, data_dir), output_dir)
