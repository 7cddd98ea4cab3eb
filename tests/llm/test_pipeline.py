"""Tests that each pipeline stage removes exactly the bad data injected for it. The corpus is synthetic."""

import random

import corpus_pipeline
from loanrisk.llm.frames import written
from tests.llm.corpus import documents, generate_text

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, path, rows, benchmark_items):
    documents(spark, rows, INPUT_SCHEMA).write.parquet(str(path / "documents.parquet"))
    documents(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_processes_the_output_of_the_previous_stage(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = generate_text(rng, 30)
    footer = generate_text(rng, 20)
    texts = {doc_id: generate_text(rng, 120) for doc_id in range(60)}
    texts[0] += f"\n{footer}"
    texts[1] += f"\n{footer}!"
    texts |= {
        100 + n: generate_text(rng, 80).upper().replace(" ", "### ") for n in range(8)
    } | {108: None, 109: ""}
    texts |= {
        200: texts[2],
        300: texts[3].replace(". ", ".\n"),
        400: f"{generate_text(rng, 90)} {benchmark_item}",
        None: generate_text(rng, 90),
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_data_dir(spark, tmp_path, [*rows, rows[4]], [benchmark_item])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("kept", "contaminated", "copies", "n_lines", "size")
        ),
    )
    columns, expected_ids = docs.columns, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 110), [200], [300], [400]]
    ):
        docs, expected_ids = written(stage(spark, docs, data_dir)), expected_ids - set(
            dropped_ids
        )
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} == expected_ids
        )

    retained = docs.collect()
    assert len(retained) == len(expected_ids) and all(
        row.n_chars == len(row.text) for row in retained
    )
    assert [row.doc_id for row in retained if footer in row.text] == [0]
    mixed = corpus_pipeline.mix(spark, docs, data_dir).collect()
    assert {row[:-1] for row in mixed} <= set(retained) and {
        row[5:-1] for row in mixed
    } == {5 * ("x",)}
    source_counts = [
        sum(row.source == source for row in mixed) for source in ("a", "b", None)
    ]
    assert all(
        abs(count - len(retained) * weight / 6) <= 1
        for weight, count in enumerate(source_counts, start=1)
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
