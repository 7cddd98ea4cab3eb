"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from loanrisk.llm.lines import CharacterMinHashLSH, dedup_lines, drop_repeated_lines
from tests.llm.corpus import documents, jaccard_components, generate_text, perturb_text
from tests.support import plan_of


def reference_deduplicate_lines(texts):
    lines = {
        (doc_id, n): line
        for doc_id, text in enumerate(texts)
        for n, line in enumerate(text.split("\n"))
    }
    normalized = {key: line.strip().lower() for key, line in lines.items()}
    shingles = {
        key: {s[i : i + 5] for i in range(max(len(s) - 4, min(len(s), 1)))}
        for key, s in normalized.items()
    }
    retained_keys = [
        key for key, root in jaccard_components(shingles, 80).items() if key == root
    ]
    return [
        "\n".join(lines[key] for key in retained_keys if key[0] == doc_id)
        for doc_id in range(len(texts))
    ]


def test_keeps_first_line_of_each_component(spark):
    rng = random.Random(0)
    common = [generate_text(rng, length) for length in (1, 4, 15, 15, 30, 60, 300)]

    def sample_line():
        base = rng.choice(common)
        return rng.choice(
            [
                common[2],
                base,
                f" {base.upper()}\r",
                perturb_text(rng, base, 1),
                generate_text(rng, 9),
                "",
                "Ok",
            ]
        )

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 9))) for _ in range(80)
    ]
    result = dedup_lines(documents(spark, texts)).sort("doc_id").collect()
    assert [row.text for row in result] == reference_deduplicate_lines(texts)
    for row, text in zip(result, texts):
        assert row.text == "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in row.removed_lines
        )


@pytest.mark.parametrize("n_shingles", [5, 20, 100, 300, 1500])
def test_banding_has_high_recall_at_threshold_across_line_lengths(n_shingles):
    rng, lsh = random.Random(0), CharacterMinHashLSH()
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé漢", k=n_shingles + 4))
        for _ in range(1000)
    ]
    full_keys = lsh.keys(pa.array(lines))
    suffix_keys = lsh.keys(pa.array([line[n_shingles // 5 :] for line in lines]))
    assert (full_keys == suffix_keys).any(axis=1).mean() >= 0.99
    assert not (full_keys[1:] == full_keys[:-1]).any()


def test_handles_edge_case_rows(odd_docs, odd_texts, no_docs, by_tag):
    rows = by_tag(dedup_lines(odd_docs))
    assert {tag for tag, row in rows.items() if row.removed_lines} == {
        "copy",
        "copy without id",
    }
    actual = [
        (rows[tag].text, rows[tag].n_lines)
        for tag in ("null text", "empty", "blank", "copy", "long")
    ]
    assert actual == [(None, 0), ("", 0), (" \n\t", 2), ("", 1), (odd_texts["long"], 1)]
    assert dedup_lines(no_docs).isEmpty()


def test_drops_only_documents_left_blank_by_deduplication(spark):
    docs = documents(
        spark, ["one line\none line", "one line\n\n", "", None, "one line\nanother"]
    )
    deduplicated = drop_repeated_lines(docs)
    assert plan_of(deduplicated).count("split(") == 1
    assert sorted(deduplicated.collect()) == [
        (0, "one line"),
        (2, ""),
        (3, None),
        (4, "another"),
    ]
