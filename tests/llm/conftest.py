import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_text

# Names that collide with the operators' internal columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = "doc digest node root place first_place removed lines spans bytes group draw rules score n_matched a.b `c"


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(0)
    return {
        "shared": generate_text(rng, 70),
        "first": generate_text(rng, 60),
        "second": generate_text(rng, 60),
        "long": generate_text(rng, 40_000),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Build edge cases labeled by ``tag``: nulls, blank and very long texts, duplicate rows and ids, extra columns."""
    rows = [
        (1, None, "a", "null text"),
        (2, "", None, "empty"),
        (3, " \n\t", "b", "blank"),
        (4, odd_texts["shared"], "a", "repeated row"),
        (4, odd_texts["shared"], "a", "repeated row"),
        (5, odd_texts["shared"], None, "copy"),
        (None, odd_texts["shared"], "b", "copy without id"),
        (6, odd_texts["first"], "b", "one id, first"),
        (6, odd_texts["second"], "b", "one id, second"),
        (7, odd_texts["long"], "c", "long"),
        (None, None, None, "all null"),
    ]
    docs = documents(spark, rows, "doc_id long, text string, source string, tag string")
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES.split())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def by_tag(odd_docs):
    """Provide a helper that checks a result preserves the rows and columns of ``odd_docs`` and indexes it by tag."""

    def collect_by_tag(result):
        rows = result.collect()
        assert (
            result.columns[: len(odd_docs.columns)] == odd_docs.columns
            and len(rows) == odd_docs.count()
        )
        assert all(
            row[name] == name
            for row in rows
            for name in CONFLICTING_COLUMN_NAMES.split()
        )
        rows_by_tag = {row.tag: row for row in rows}
        assert all(row == rows_by_tag[row.tag] for row in rows)
        return rows_by_tag

    return collect_by_tag
