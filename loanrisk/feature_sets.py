"""Feature set definitions for model training."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from loanrisk.schema import source_column

CATEGORIES = ("home_ownership", "grade", "sub_grade", "emp_length", "purpose")
TITLES = ("emp_title", "title")

DEFAULT_BINS = 32


@dataclass(frozen=True)
class FeatureSet:
    """A set of human-readable feature names, in feature vector order.

    Tree models treat ``nominal`` features as unordered categoricals and all other features as ordered.
    If ``bins_from`` names a categorical feature, its cardinality sets the number of bins.
    """

    name: str
    features: tuple[str, ...]
    nominal: tuple[str, ...] = ()
    bins_from: str | None = None

    @property
    def sources(self) -> tuple[str, ...]:
        """The loan book columns that the features are derived from."""
        return tuple(map(source_column, self.features))

    @property
    def categories(self) -> tuple[str, ...]:
        """The categorical features, which are encoded as vocabulary indices."""
        return tuple(feature for feature in self.features if feature in CATEGORIES)

    def arities(self, vocabulary_sizes: Mapping[str, int]) -> dict[str, int]:
        """Return the cardinality of each nominal feature, including index 0 for unknown values."""
        return {
            feature: vocabulary_sizes.get(feature, 0) + 1 for feature in self.nominal
        }

    def max_bins(self, vocabulary_sizes: Mapping[str, int]) -> int:
        """Return the number of bins for tree splits, at least the cardinality of every nominal feature."""
        requested_bins = (
            vocabulary_sizes.get(self.bins_from, 0) + 1
            if self.bins_from
            else DEFAULT_BINS
        )
        return max(2, requested_bins, *self.arities(vocabulary_sizes).values())


def get_distinct_features(feature_sets: Iterable[FeatureSet]) -> list[str]:
    """Return the distinct features across all sets, in order of first appearance."""
    return list(
        dict.fromkeys(
            feature for feature_set in feature_sets for feature in feature_set.features
        )
    )


# The three feature sets used for model comparison. Each is a superset of the previous one.
CORE4 = FeatureSet("core4", ("dti", "loan_amount", "funded_amount", "annual_income"))

NUMERIC13 = FeatureSet(
    "numeric13",
    (
        "dti",
        "delinquent_2_years",
        "inquiries_last_6_months",
        "installment",
        "loan_amount",
        "funded_amount",
        "investor_funds",
        "annual_income",
        "open_account",
        "public_records",
        "revol_bal",
        "revol_util",
        "total_acc",
    ),
)

MIXED20 = FeatureSet(
    "mixed20",
    (
        "dti",
        "delinquent_2_years",
        "inquiries_last_6_months",
        "zip_code",
        "home_ownership",
        "grade",
        "installment",
        "term",
        "loan_amount",
        "funded_amount",
        "investor_funds",
        "sub_grade",
        "emp_length",
        "annual_income",
        "purpose",
        "open_account",
        "public_records",
        "revol_bal",
        "revol_util",
        "total_acc",
    ),
    nominal=("home_ownership", "grade", "emp_length"),
    bins_from="purpose",
)

FEATURE_SETS = (NUMERIC13, MIXED20, CORE4)

# Source columns required to train all models.
REQUIRED_COLUMNS = ("loan_status", *MIXED20.sources)
