"""Maintain stored counts incrementally per micro-batch, avoiding a full recomputation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanrisk.operators.frames import create_small_df
from loanrisk.runtime.workspace import materialize
from loanrisk.sources.store import Draft, Store
from loanrisk.streaming.delivery import start_store_query
from loanrisk.streaming.newest import stream_revisions


def add_to_totals(
    draft: Draft, table: str, by: Sequence[str], deltas: DataFrame
) -> None:
    """Add the counts in ``deltas`` to a stored table, dropping groups whose counts are all 0."""
    count_cols = [column for column in deltas.columns if column not in by]
    totals = (
        draft.read(table)
        .unionByName(deltas)
        .groupBy(*by)
        .agg(*(F.sum(col).alias(col) for col in count_cols))
    )
    draft.replace(
        table,
        (
            totals.where(" OR ".join(f"{col} != 0" for col in count_cols))
            if by
            else totals
        ),
    )


def start_totals_query(
    records: DataFrame,
    store: Store,
    table: str,
    count_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    per: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``table`` as the result of ``count_fn`` over the latest record per loan id and value of ``per``.

    ``count_fn`` returns counts grouped by the ``by`` columns, and each id must contribute independently. Each batch
    retracts its loans' previous contributions and adds their new ones, so the cost scales with the batch size.
    """

    def update_totals(batch: DataFrame, draft: Draft) -> None:
        changes = materialize(batch)
        old, new = (
            count_fn(changes.where(F.col("is_new") == is_new))
            for is_new in (False, True)
        )
        retractions = old.withColumns(
            {column: -F.col(column) for column in old.columns if column not in by}
        )
        add_to_totals(draft, table, by, new.unionByName(retractions))

    store.ensure(
        table, lambda: count_fn(create_small_df(store.spark, [], records.schema))
    )
    return start_store_query(
        stream_revisions(records, per), store, update_totals, interval
    )
