"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import iter_text_slices
from loanrisk.operators.joins import lookup_join, measure_size_bytes
from loanrisk.runtime.session import configured
from loanrisk.runtime.workspace import materialize

# Use a lower broadcast threshold than elsewhere to leave executor memory for Python workers.
MAX_BROADCAST_BYTES = 16 * 2**20

WORD = r"[^\x20\x09-\x0D]+"

_WRITE_CONF = {
    # Several copies of each text batch are held in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Upstream shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Row packing depends on input order. If a retry produces different output, rerun all downstream tasks.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, which survives executor loss, and clean up upstream shuffle files."""
    with configured(rows.sparkSession, _WRITE_CONF):
        return materialize(rows)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    return measure_size_bytes(table) <= MAX_BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table, broadcasting it if small enough and otherwise salting the hot keys of ``rows``."""
    return lookup_join(rows, table, key, how, max_bytes=MAX_BROADCAST_BYTES)


def document_key() -> Column:
    """Build a composite key from the document id and a hash of the text, since ids may be duplicated or null."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )


def digest(*columns: str) -> Column:
    """Hash ``columns`` into a 128-bit join key to avoid shuffling the values themselves."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def has_words(column: str) -> Column:
    """Check whether a text contains non-whitespace. The first byte is usually enough, which avoids decoding it."""
    return (F.col(column) >= "!") | F.col(column).rlike(WORD)


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def map_text_batches(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the result of ``sanitize_text`` in small slices of rows."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters on its result.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        sanitize_text()
    )


def alias_passthrough_columns(rows: DataFrame, *used_columns: str) -> DataFrame:
    """Give all columns except ``used_columns`` positional aliases to avoid collisions with intermediate columns."""
    return rows.toDF(
        *(
            name if name in used_columns else _passthrough_alias(index)
            for index, name in enumerate(rows.columns)
        )
    )


def restore_passthrough_columns(
    rows: DataFrame, original: DataFrame, **added: Column
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` by selecting the columns of ``original``, followed by those in ``added``.

    An added column replaces any original column with the same name.
    """
    existing_names, columns = set(rows.columns), []
    for index, name in enumerate(original.columns):
        source_col = F.col(
            _passthrough_alias(index)
            if _passthrough_alias(index) in existing_names
            else name
        )
        columns.append(
            added.pop(name.lower()).alias(name.lower())
            if name.lower() in added
            else source_col.alias(name)
        )
    return rows.select(
        *columns, *(column.alias(name) for name, column in added.items())
    )


def _passthrough_alias(place: int) -> str:
    return f"_aside_{place}"
