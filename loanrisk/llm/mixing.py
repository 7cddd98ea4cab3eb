"""Sample sources to target weights, using hash thresholds computed from histograms.

Each document gets a deterministic sampling hash (``draw``) from its id and text. A source sampled at 1.3 times its
size contributes every document once, plus a second copy of those whose hash is below a threshold. Documents are
never sorted, and everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.frames import (
    WORD,
    lookup,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.operators.frames import union_all
from loanrisk.operators.running import running_totals

MAX_EPOCHS = 3

# Number of sampling hash bits resolved by each histogram pass.
BUCKET_BITS = 10
_DRAW_BITS = 60


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().withColumns({"all": F.lit(0), "one": F.lit(1)})
    )
    ranked = running_totals(
        written(sources), ["all"], F.col("source").asc_nulls_last(), ["one"]
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("running_one") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. ``weights`` has the columns ``source`` and ``weight``.

    A budget is a fraction of the total word count, allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. Mixes are nested: a larger budget
    samples every document at least as often as a smaller one. A source deviates from its target by at most half the
    word count of the rows sharing one sampling hash.

    Adds ``size`` in words and ``source_size``; ``target`` and ``copies`` for the first budget; and
    ``copies_by_budget``. Null text has size 0, and a null source is its own group. Sources without a positive weight
    are not sampled, and multiple weights for a source are summed. Rows with the same id and text, including nulls,
    share a hash and are sampled together. Other columns are preserved unless an added column overwrites them. Empty
    input produces empty output.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs budgets of at least 0, and max_epochs of at least 1"
        )
    hashed_docs = alias_passthrough_columns(
        docs, "doc_id", "text", "source"
    ).withColumns(
        {
            "group": F.struct("source"),
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
                "long"
            ),
            "draw": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
            ),
        }
    )
    draws = written(hashed_docs.select("group", "size", "draw"))
    source_sizes = draws.groupBy("group").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where("weight > 0 AND weight < double('Infinity')")
    source_weights = valid_weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = written(
        source_sizes.join(source_weights, "group", "left").fillna({"weight": 0.0})
    )

    targets = union_all(
        _allocate_word_budget(sources, share, max_epochs).withColumn(
            "budget", F.lit(index)
        )
        for index, share in enumerate(budgets)
    )
    rules = F.sort_array(
        F.collect_list(F.struct("budget", "target", "epochs", "threshold"))
    )
    sampling_plans = written(
        _compute_sampling_thresholds(draws, targets)
        .groupBy("group", "source_size")
        .agg(rules.alias("rules"))
    )
    copies = F.expr(
        "transform(rules, rule -> rule.epochs + int(draw < rule.threshold))"
    )
    return restore_passthrough_columns(
        lookup(hashed_docs, sampling_plans, "group"),
        docs,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("rules")[0]["target"],
        copies=copies[0],
        copies_by_budget=copies,
    )


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``mix_sources`` copy count, numbering the copies from 1 in ``epoch``."""
    mixed = mix_sources(
        alias_passthrough_columns(docs, "doc_id", "text", "source"),
        weights,
        [budget],
        max_epochs,
    )
    sampled = mixed.where("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return restore_passthrough_columns(sampled, docs, epoch=F.col("epoch"))


def _allocate_word_budget(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute per-source targets, raising the words per unit of weight until uncapped sources cover the shortfall."""
    capacity = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= capacity
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "group",
                "source_size",
                F.least(capacity, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_sampling_thresholds(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and the hash ``threshold`` for sampling the remainder.

    A histogram locates the bucket where the cumulative word count reaches the remainder (``missing``). That bucket
    is refined on the next hash bits until it holds a single hash, which is included unless that increases the error.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns(
        {"epochs": epochs, "missing": F.col("target") - epochs * F.col("source_size")}
    )
    target_cols = [name for name in targets.columns if name != "missing"]
    resolved = [
        targets.where("missing <= 0").select(
            *target_cols, F.lit(0).cast("long").alias("threshold")
        )
    ]
    pending = targets.where("missing > 0").withColumn("prefix", F.lit(0).cast("long"))

    for shift in count(_DRAW_BITS, -BUCKET_BITS):
        join_key = F.struct("group", "prefix").alias("cell")
        candidates = draws.withColumn("prefix", F.shiftright("draw", shift)).select(
            join_key, "size", "draw"
        )
        candidates = lookup(
            candidates, written(pending.select(join_key).distinct()), "cell"
        )
        histogram = candidates.groupBy(
            "cell", F.shiftright("draw", shift - BUCKET_BITS).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("cell").orderBy("bucket")
        ) - F.col("words")
        boundary = pending.select(*target_cols, "missing", join_key).join(
            histogram.withColumn("below", preceding_words), "cell"
        )
        boundary = boundary.where("below < missing AND missing <= below + words")
        boundary = written(
            boundary.withColumn("missing", F.col("missing") - F.col("below"))
        )

        threshold = F.expr("least + int(2 * missing >= words)")
        resolved.append(
            boundary.where("least = greatest").select(
                *target_cols, threshold.alias("threshold")
            )
        )
        pending = boundary.where("least < greatest").select(
            *target_cols, "missing", F.col("bucket").alias("prefix")
        )
        if pending.isEmpty():
            return union_all(resolved)
