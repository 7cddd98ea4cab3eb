"""Tests for token counts, using the tokenizers library as the reference."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from loanrisk.llm import jobs
from loanrisk.llm.pretokenizer import PreTokenizer
from loanrisk.llm.token_counts import count_tokens
from tests.llm.corpus import documents

# Special tokens, contractions, unusual whitespace, and letters with context-dependent lowercasing or composition.
TEXT_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| 's 'LL ' Word 2024 ... ΟΔΟΣ İ ß ǅ e\u0301 \u0301 漢字 😀 ½".split(),
    *"  \n\t\r\x00\x1c\x85\xa0\u2003\u200b\u1100\u1161\u212b\U00010d50",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def generate_fuzz_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, chr(rng.randrange(0xD800))], k=rng.randint(0, 8)
            )
        )
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_subword_counts_of_pre_tokens_sum_to_reference_count(name):
    pre_tokenizer = PreTokenizer(Path(get_tokenizer_path(name)).read_text("utf-8"))
    texts = generate_fuzz_texts(20_000)
    assert [
        sum(map(pre_tokenizer.count_pieces, pre_tokenizer.split(text)))
        for text in texts
    ] == reference_token_counts(name, texts)


@pytest.mark.parametrize("n_common", [0, 20])
def test_counts_are_independent_of_the_number_of_common_pre_tokens(spark, n_common):
    texts = [*generate_fuzz_texts(300), "x" * 5000, "the " * 5000]
    result = count_tokens(
        documents(spark, texts), get_tokenizer_path(jobs.TOKENIZER_FILE), n_common
    )
    assert [row.n_tokens for row in sorted(result.collect())] == reference_token_counts(
        jobs.TOKENIZER_FILE, texts
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.collect()
    counts = reference_token_counts(jobs.TOKENIZER_FILE, [doc.text for doc in docs])
    expected = [
        (doc.doc_id, len((doc.text or "").encode()), count)
        for doc, count in zip(docs, counts)
    ]
    actual = map(
        tuple, count_tokens(odd_docs, get_tokenizer_path(jobs.TOKENIZER_FILE)).collect()
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert count_tokens(no_docs, get_tokenizer_path(jobs.TOKENIZER_FILE)).isEmpty()


def test_token_counts_job_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(jobs.read_table(spark, sample_dir, "documents").collect())
    counts = reference_token_counts(jobs.TOKENIZER_FILE, [doc.text for doc in docs])
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 2048)
        for doc, count in zip(docs, counts)
    ]
    assert sorted(jobs.token_counts(spark, sample_dir).collect()) == expected
