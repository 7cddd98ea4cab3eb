"""The stored loan book, updated by both batch merges and the change stream."""

from pyspark.sql import DataFrame

from loanrisk.sources.changing import LoanTable
from loanrisk.sources.store import Store

BOOK = LoanTable("book")


def initialize_book(store: Store, loans_df: DataFrame) -> None:
    """Create the book table from ``loans_df`` if it does not exist."""
    if BOOK.name not in store.current():
        with store.update() as draft:
            BOOK.create(draft, loans_df)


def read_book_overview(store: Store) -> DataFrame:
    """Return each book row with its source record ID, merge status and most frequently updated columns."""
    return BOOK.read(store.current()).select(
        "id",
        "record_id",
        "row_state",
        "loan_status",
        "funded_amnt",
        "home_ownership",
        "dti",
        "revol_bal",
    )
