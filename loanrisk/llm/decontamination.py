"""Detect benchmark contamination in training text using spaced seeds, which tolerate token substitutions.

A seed is the hash of the tokens that a mask marks with ``#``; tokens marked ``-`` are ignored. The masks are chosen
so that at least one avoids every substitution in a window, wherever they occur. Matching seeds produce candidate
alignments between a document and an item, which are verified token by token. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import prevent_inlining
from loanrisk.llm.frames import (
    document_key,
    lookup,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.llm.sparse_joins import split_by_bloom_filter, sparse_lookup_join

_TOKEN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` consecutive tokens with at most ``max_substitutions`` mismatches."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###-#-#")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss a window with substitutions at {substituted}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [offset for offset, symbol in enumerate(mask) if symbol == "#"]
            for mask in self.masks
        ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, the overlapping ``item_ids`` and ``n_matched_tokens`` to each row of ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Tokens are lowercased runs of letters, marks and digits,
    so punctuation and whitespace are ignored. Every overlap is detected, regardless of position or text length. An
    item shorter than a window must match as many tokens as a window requires, or match in full. Items shorter than
    every mask are ignored because they are too short to indicate contamination.

    Null and empty texts never match. Each row is evaluated on its own text, even if ids are duplicated or null.
    Other columns are preserved unless an added column replaces them. An empty benchmark flags no rows.
    """
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "doc", document_key()
    )
    items = benchmark.groupBy(_tokenize_text().alias("tokens")).agg(
        F.collect_set("item_id").alias("item_ids")
    )
    items = written(items.withColumn("item", F.monotonically_increasing_id()))
    item_seeds = written(
        _extract_seeds(items, "item", seeds).withColumnRenamed(
            "position", "item_position"
        )
    )

    tokenized = keyed_docs.select(
        "doc", prevent_inlining(_tokenize_text()).alias("tokens")
    )
    candidate_seeds, _ = split_by_bloom_filter(
        _extract_seeds(tokenized, "doc", seeds), item_seeds, "seed"
    )
    hits = lookup(candidate_seeds, item_seeds, "seed")
    alignments = hits.groupBy("doc", "item").agg(
        F.collect_set(F.expr("position - item_position")).alias("shifts")
    )
    alignments = written(
        lookup(
            written(alignments),
            items.withColumnRenamed("tokens", "item_tokens"),
            "item",
        )
    )

    aligned = sparse_lookup_join(keyed_docs.select("doc", "text"), alignments, "doc")
    aligned = aligned.withColumn("tokens", prevent_inlining(_tokenize_text()))
    matches = _find_matched_positions(
        aligned.withColumn("shift", F.explode("shifts")), seeds
    )
    overlaps = matches.groupBy("doc").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.size(F.collect_set("position")).cast("long").alias("n_matched"),
    )
    return restore_passthrough_columns(
        sparse_lookup_join(keyed_docs, written(overlaps), "doc", "left"),
        docs,
        contaminated=F.col("n_matched").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        n_matched_tokens=F.coalesce("n_matched", F.lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    annotated_docs = find_contamination(
        alias_passthrough_columns(docs, "doc_id", "text"), benchmark, seeds
    )
    return restore_passthrough_columns(annotated_docs.where("NOT contaminated"), docs)


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        F.expr("lower(text COLLATE UNICODE) COLLATE UTF8_BINARY"), F.lit(_TOKEN), 0
    )


def _extract_seeds(tokenized: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """Return a row of ``key``, ``position`` and ``seed`` for each mask at each position where it fits."""
    exploded = tokenized.select(
        key, "tokens", F.posexplode("tokens").alias("position", "token")
    )
    hashes = [
        f"if(position + {offsets[-1]} < size(tokens), "
        f"xxhash64({mask_index}, {', '.join(f'tokens[position + {offset}]' for offset in offsets)}), NULL)"
        for mask_index, offsets in enumerate(seeds.offsets)
    ]
    return exploded.selectExpr(
        key, "position", f"explode(array({', '.join(hashes)})) AS seed"
    ).where("seed IS NOT NULL")


def _find_matched_positions(aligned: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the ``position`` of each document token that matches the item within a window with enough matches."""
    matches_sql = """filter(sequence(shift, shift + size(item_tokens) - 1),
                         position -> get(tokens, position) = item_tokens[position - shift])"""
    aligned = aligned.withColumn("agreeing", prevent_inlining(F.expr(matches_sql)))
    min_matches = f"least(size(item_tokens), {seeds.window - seeds.max_substitutions})"
    windows_sql = f"""transform(agreeing, (position, i) ->
        if(get(agreeing, i + {min_matches} - 1) - position < {seeds.window}, slice(agreeing, i + 1, {min_matches}), array()))"""
    return aligned.selectExpr(
        "doc",
        "item_ids",
        f"explode(array_distinct(flatten({windows_sql}))) AS position",
    )
