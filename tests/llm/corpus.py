"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators.frames import create_small_df
from loanrisk.runtime.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string"

_FUNCTION_WORDS = "the of and to in a is that it for".split()


def documents(
    spark: SparkSession, rows: Iterable, schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame materialized across several files. Non-tuple rows get their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return materialize(create_small_df(spark, rows, schema).repartition(3))


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase + "éñ", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences that mix random words with English function words."""
    tokens = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in words(rng, n_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, n_words, 11)
    )


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), n_changes), words(rng, n_changes)
    ):
        tokens[index] = word
    return " ".join(tokens)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(sets: dict, min_pct: int) -> dict:
    """Run ``connected_components`` over all non-empty set pairs with Jaccard similarity >= ``min_pct`` percent."""
    pairs = combinations([(key, items) for key, items in sets.items() if items], 2)
    return connected_components(
        sets,
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if 100 * len(a & b) >= min_pct * len(a | b)
        ],
    )
