"""Vocabulary building and integer encoding for string columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES
from loanrisk.functions.status import (
    LATE_LABEL,
    NO_LABEL,
    REPAID_LABEL,
    STATUS,
    outcome_token,
)
from loanrisk.functions.values import token
from loanrisk.operators.cohorts import get_recoded_history
from loanrisk.operators.frames import create_small_df
from loanrisk.operators.joins import lookup_join
from loanrisk.operators.running import running_totals, small_running_totals
from loanrisk.runtime.workspace import materialize

MODEL_ATTRIBUTES = (STATUS, *CATEGORIES)

# Vocabularies with up to this many tokens are inlined in the query plan. Larger ones are joined as lookup tables.
MAX_INLINE_TOKENS = 512


def unpivot_attributes(
    rows: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``attribute``, with its ``raw_value`` and normalized ``token``."""
    unpivoted_df = rows.unpivot(list(keep), list(attributes), "attribute", "raw_value")
    return unpivoted_df.withColumn("token", token("raw_value"))


def count_tokens(loans: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` of each non-empty token in historical loans. Statuses are mapped to outcomes."""
    unpivoted_df = unpivot_attributes(get_recoded_history(loans), attributes)
    return (
        unpivoted_df.groupBy("attribute", "token")
        .agg(F.count("*").alias("n"))
        .where(F.col("token") != "")
    )


def assign_token_codes(tokens: DataFrame) -> DataFrame:
    """Assign a ``code`` to each distinct ``attribute`` and ``token`` pair, with a fast path for low cardinality.

    Codes follow code point order, so they do not depend on row order. Category codes start at 1, with 0
    reserved for blank and unknown values. Outcome codes start at 2, after the fixed repaid and late labels.
    """
    head_df = _with_codes(tokens.limit(MAX_INLINE_TOKENS + 1), small_running_totals)
    rows = head_df.collect()
    if len(rows) > MAX_INLINE_TOKENS:
        return materialize(assign_high_cardinality_codes(tokens))
    return create_small_df(tokens.sparkSession, rows, head_df.schema).coalesce(1)


def assign_high_cardinality_codes(tokens: DataFrame) -> DataFrame:
    """Assign the same codes as ``assign_token_codes``, for vocabularies that grow with the data."""
    return _with_codes(tokens, running_totals)


def _with_codes(
    tokens: DataFrame, running_totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    is_outcome = f"attribute = '{STATUS}'"
    fixed_code = f"CASE WHEN token = '' THEN 0 WHEN {is_outcome} THEN {_fixed_label_sql('token')} END"
    increments_df = tokens.selectExpr("*", f"int({fixed_code} IS NULL) AS step")
    indexed_df = running_totals_fn(
        increments_df, ["attribute"], F.col("token"), ["step"]
    )
    return indexed_df.selectExpr(
        *tokens.columns,
        f"coalesce({fixed_code}, running_step + int({is_outcome})) AS code",
    )


def _fixed_label_sql(text: str) -> str:
    """Build SQL mapping the repaid and late tokens to their labels, which are fixed even if absent from the data."""
    return f"CASE {text} WHEN 'fullypaid' THEN {REPAID_LABEL:.0f} WHEN 'late' THEN {LATE_LABEL:.0f} END"


class Vocabulary:
    """Token-to-code mapping learned from historical loans.

    Backed by a small or materialized table with ``attribute``, ``token`` and ``code`` columns.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("attribute", "token", "code")

    @classmethod
    def learn(
        cls, loans: DataFrame, attributes: Sequence[str] = MODEL_ATTRIBUTES
    ) -> Vocabulary:
        """Fit all attributes in one pass over the historical loans, before cleaning or the train/test split."""
        return cls(assign_token_codes(count_tokens(loans, attributes)))

    @cached_property
    def _inline(self) -> dict[str, dict[str, int]] | None:
        """The codes by attribute and token, or None if the vocabulary is too large to inline."""
        rows = self.table.take(MAX_INLINE_TOKENS + 1)
        if len(rows) > MAX_INLINE_TOKENS:
            return None
        codes: dict[str, dict[str, int]] = {}
        for attribute, token_value, code in rows:
            codes.setdefault(attribute, {})[token_value] = code
        return codes

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of tokens per attribute. Attributes with no tokens are omitted."""
        if self._inline is None:
            return dict(self.table.groupBy("attribute").count().collect())
        return {attribute: len(codes) for attribute, codes in self._inline.items()}

    def with_codes(self, rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Add ``<attribute>_code`` columns. Blank and unknown values map to 0, and nulls stay null."""
        encoded_df = self._look_up(
            rows, {attribute: token(attribute) for attribute in attributes}
        )
        return encoded_df.withColumns(
            {
                f"{name}_code": F.expr(
                    f"if({name} IS NULL, NULL, coalesce({name}_code, 0))"
                )
                for name in attributes
            }
        )

    def with_label(self, loans: DataFrame) -> DataFrame:
        """Add each raw loan's outcome code as ``label``, or -1 if the outcome is missing or unknown."""
        encoded_df = self._look_up(
            loans.withColumn("_outcome", outcome_token()), {STATUS: F.col("_outcome")}
        )
        label = F.expr(
            f"coalesce({STATUS}_code, {_fixed_label_sql('_outcome')}, {NO_LABEL}D)"
        )
        return encoded_df.withColumn("label", label).drop("_outcome", f"{STATUS}_code")

    def _look_up(self, rows: DataFrame, token_exprs: dict[str, Column]) -> DataFrame:
        """Add ``<attribute>_code`` for each attribute's token. Out-of-vocabulary tokens map to null."""
        if self._inline is not None:
            return rows.withColumns(
                {
                    f"{name}_code": self._literal_map(name)[expr]
                    for name, expr in token_exprs.items()
                }
            )
        encoded_df = rows
        for name, expr in token_exprs.items():
            join_key = expr.alias("_token")
            lookup_df = self.table.where(F.col("attribute") == name)
            lookup_df = lookup_df.select(
                F.col("token").alias("_token"), F.col("code").alias(f"{name}_code")
            )
            encoded_df = lookup_join(
                encoded_df.select("*", join_key),
                lookup_df,
                "_token",
                "left",
                rows.select(join_key),
            )
            encoded_df = encoded_df.drop("_token")
        return encoded_df

    def _literal_map(self, attribute: str) -> Column:
        """Return an attribute's codes as a map literal. Spark parses the JSON once, during constant folding."""
        return F.from_json(
            F.lit(json.dumps(self._inline.get(attribute, {}))), "map<string, bigint>"
        )

    def additions(
        self, loans: DataFrame, attributes: Sequence[str] = CATEGORIES
    ) -> DataFrame:
        """Return new entries for out-of-vocabulary category tokens in the historical rows of ``loans``.

        New codes continue from each attribute's maximum existing code, so saved models remain valid.
        """
        new_tokens = count_tokens(loans, attributes).join(
            self.table, ["attribute", "token"], "left_anti"
        )
        max_codes = self.table.groupBy("attribute").agg(F.max("code").alias("greatest"))
        return (
            assign_token_codes(new_tokens)
            .join(
                F.broadcast(max_codes), "attribute", "left"
            )  # Safe to broadcast: one row per attribute
            .select(
                "attribute",
                "token",
                (F.col("code") + F.zeroifnull("greatest")).alias("code"),
            )
        )
