"""Report jobs that each apply one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.decontamination import find_contamination
from loanrisk.llm.embeddings import find_embedding_duplicates
from loanrisk.llm.lines import dedup_lines
from loanrisk.llm.minhash import TensoredMinHashLSH, find_near_duplicates
from loanrisk.llm.mixing import cyclic_weights, mix_sources
from loanrisk.llm.pii import DETECTORS, find_personal_data
from loanrisk.llm.quality import score_quality
from loanrisk.llm.repeats import remove_repeats
from loanrisk.llm.token_counts import count_tokens

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents, and report removal counts and a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edge count and component within its label, at a cosine similarity threshold of 0.98."""
    clustered = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII spans, plus all spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans = F.col("pii_spans")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_by_kind, DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark text, and which items it matches."""
    flagged = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_matched_tokens",
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("item_ids"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.85."""
    scheme = TensoredMinHashLSH(shingle_words=3, threshold=0.85)
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"), scheme)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the corpus itself."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "kept"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context limit. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
