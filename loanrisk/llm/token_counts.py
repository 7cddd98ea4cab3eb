"""Exact token counts without materializing token ids.

BPE merges never cross pre-token boundaries, so a document's token count is the sum of frequency times piece count
over its pre-tokens. The merges are the expensive step and run only once per distinct pre-token in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import rebatch_by_bytes
from loanrisk.llm.frames import sanitize_text, written
from loanrisk.llm.pretokenizer import PreTokenizer

# The most frequent short pre-tokens are broadcast. These two limits keep the broadcast table under 20 MB.
N_COMMON = 2**19
MAX_COMMON_BYTES = 30

_BYTES_PER_BATCH = 2**22


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, n_common: int = N_COMMON
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs_df``.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library and must be readable on the driver.
    Counts match the library's without added special tokens, truncation or padding; a special token that appears in
    the text counts as one token.

    Frequencies are joined to piece counts in two parts. The ``n_common`` most frequent pre-tokens, which are the hot
    keys and account for most occurrences, are joined map-side. Only the remaining rare pre-tokens are shuffled.

    Null text is treated as empty. Each row is counted independently, even if its id is duplicated or null. Other
    columns are ignored, and empty input produces empty output.
    """
    sc = docs_df.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    vocab_df = _build_vocabulary(texts_df, tokenizer_json)

    short_df = vocab_df.where(F.octet_length("pre_token") <= MAX_COMMON_BYTES)
    common_vocab = short_df.where(
        F.col("frequency") > _find_frequency_cutoff(short_df, n_common)
    ).select("pre_token", "n_pieces")
    common_vocab = sc.broadcast(common_vocab.toArrow().combine_chunks())

    def count_common_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(tokenizer_json.value)
        return (
            _compute_partial_counts(batch, pre_tokenizer, common_vocab.value)
            for batch in rebatch_by_bytes(batches, _BYTES_PER_BATCH)
        )

    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: string, times: int>>"
    counts_df = written(
        texts_df.mapInArrow(count_common_tokens, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_df = counts_df.select("row", F.inline("rare")).join(vocab_df, "pre_token")
    rare_df = written(
        rare_df.groupBy("row").agg(
            F.sum(F.col("times").cast("long") * F.col("n_pieces")).alias("n_rare")
        )
    )
    n_tokens = F.col("n_tokens") + F.coalesce("n_rare", F.lit(0))
    return counts_df.join(rare_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(texts_df: DataFrame, tokenizer_json: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and ``n_pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(tokenizer_json.value)
        for batch in rebatch_by_bytes(batches, _BYTES_PER_BATCH):
            counts = _pre_tokenize(batch, pre_tokenizer).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), names=["pre_token", "frequency"])

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(tokenizer_json.value)
        for batch in batches:
            pre_tokens = batch["pre_token"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "n_pieces",
                pa.array(map(pre_tokenizer.count_pieces, pre_tokens), pa.int32()),
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, frequency long"
    )
    frequencies_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return written(
        frequencies_df.mapInArrow(
            count_pieces, "pre_token string, frequency long, n_pieces int"
        )
    )


def _find_frequency_cutoff(vocab_df: DataFrame, n_common: int) -> int:
    """Find a frequency that at most ``n_common`` pre-tokens exceed, using a histogram of a few hundred buckets."""
    histogram = vocab_df.groupBy(F.floor(8 * F.log2("frequency")).alias("bucket"))
    cumulative_count = 0
    for _, n_pre_tokens, max_frequency in sorted(
        histogram.agg(F.count("*"), F.max("frequency")).collect(), reverse=True
    ):
        cumulative_count += n_pre_tokens
        if cumulative_count > n_common:
            return max_frequency
    return 0


def _pre_tokenize(batch: pa.RecordBatch, pre_tokenizer: PreTokenizer) -> pa.ListArray:
    def split_texts(chunk: pa.RecordBatch) -> pa.ListArray:
        return pa.array(
            [pre_tokenizer.split(text) for text in chunk["text"].to_pylist()],
            pa.list_(pa.string()),
        )

    return pa.concat_arrays([split_texts(chunk) for chunk in rebatch_by_bytes([batch])])


def _compute_partial_counts(
    batch: pa.RecordBatch, pre_tokenizer: PreTokenizer, common_vocab: pa.Table
) -> pa.RecordBatch:
    """Return each document's token count for common pre-tokens, plus the frequencies of its rare pre-tokens."""
    pre_tokens = _pre_tokenize(batch, pre_tokenizer)
    encoded = pre_tokens.flatten().dictionary_encode()
    packed_keys = (
        pre_tokens.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    row_indices = unique_keys >> 32
    dict_indices = unique_keys & 0xFFFFFFFF

    common_indices = pc.index_in(common_vocab["pre_token"], encoded.dictionary)
    n_pieces = np.full(len(encoded.dictionary), -1)
    n_pieces[common_indices.drop_null().to_numpy()] = (
        common_vocab["n_pieces"].filter(common_indices.is_valid()).to_numpy()
    )
    is_rare = n_pieces[dict_indices] < 0
    n_tokens = np.bincount(
        row_indices, counts * np.maximum(n_pieces, 0)[dict_indices], batch.num_rows
    )
    rare_counts = pa.StructArray.from_arrays(
        [
            encoded.dictionary.take(dict_indices[is_rare]),
            counts[is_rare].astype(np.int32),
        ],
        ["pre_token", "times"],
    )
    offsets = np.searchsorted(
        row_indices[is_rare], np.arange(batch.num_rows + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": n_tokens.astype(np.int64),
            "rare": pa.ListArray.from_arrays(offsets, rare_counts),
        }
    )
