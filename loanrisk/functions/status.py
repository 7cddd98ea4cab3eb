"""Cohorts and outcomes derived from the raw ``loan_status``. Comparisons are case-sensitive and untrimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrisk.functions.values import token

STATUS = "loan_status"

# Cohorts
HISTORY = "history"
OPEN = "open"
DROPPED = "dropped"

# Outcomes and their class labels
REPAID = "Fully Paid"
LATE = "Late"
REPAID_LABEL = 0.0
LATE_LABEL = 1.0
NO_LABEL = -1.0

# Raw status values in the lender's exports
OPEN_STATUS = "Current"
JUNK_STATUS = "Oct-2015"
JUST_ISSUED_PREFIX = "Iss"
LATE_PREFIXES = ("Late", "Default", "I", "Cha")
OFF_POLICY_REPAID = "Does not meet the credit policy. Status:Fully Paid"
OFF_POLICY_CHARGED_OFF = "Does not meet the credit policy. Status:Charged Off"

_IS_OPEN = f"{STATUS} = '{OPEN_STATUS}'"
_IS_HISTORY = f"{STATUS} NOT IN ('{OPEN_STATUS}', '{JUNK_STATUS}') AND {STATUS} NOT LIKE '{JUST_ISSUED_PREFIX}%'"
_HAS_LATE_PREFIX = " OR ".join(f"{STATUS} LIKE '{prefix}%'" for prefix in LATE_PREFIXES)
_OUTCOME = f"""
    CASE WHEN {_IS_HISTORY} THEN
        CASE WHEN {_HAS_LATE_PREFIX} OR {STATUS} = '{OFF_POLICY_CHARGED_OFF}' THEN '{LATE}'
             WHEN {STATUS} = '{OFF_POLICY_REPAID}' THEN '{REPAID}'
             ELSE {STATUS} END
    END"""


def is_open() -> Column:
    """Check whether the loan is still being repaid and therefore needs a forecast."""
    return F.expr(_IS_OPEN)


def is_history() -> Column:
    """Check whether the loan has a known outcome that can be used for training."""
    return F.expr(_IS_HISTORY)


def cohort() -> Column:
    """Return the cohort: ``history``, ``open`` or ``dropped`` (null or invalid statuses and newly issued loans)."""
    return F.expr(
        f"CASE WHEN {_IS_OPEN} THEN '{OPEN}' WHEN {_IS_HISTORY} THEN '{HISTORY}' ELSE '{DROPPED}' END"
    )


def outcome() -> Column:
    """Return ``Fully Paid`` or ``Late`` for the history cohort, and null for other loans.

    An unmapped status passes through unchanged and becomes its own class, rather than defaulting
    to either outcome.
    """
    return F.expr(_OUTCOME)


def outcome_token() -> Column:
    """Return the normalized outcome that determines the label, or an empty string outside the history cohort."""
    return token(_OUTCOME)


def is_late(label_col: str = "label") -> Column:
    """Check whether a label or prediction column equals the late label. All other classes count as not late."""
    return F.expr(f"{label_col} = {LATE_LABEL}")
