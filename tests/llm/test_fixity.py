"""Test WARC round trips and the Merkle audit. The pages and the archive corruption are synthetic."""

import gzip
import random
import shutil

import pytest

from loanrisk.llm.fixity import MerkleForest, audit_replicas
from loanrisk.llm.warc import read_warc, write_warc
from tests.llm.corpus import documents, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2024-05-01T12:00:00Z"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    regular = [
        (
            n,
            f"http://example.org/{n}",
            f"<p>{generate_text(rng, rng.randint(1, 200))}</p>",
        )
        for n in range(150)
    ]
    edge_cases = [
        (None, None, None),
        (200, "", ""),
        (201, "x", "WARC/1.1\r\n\r\n"),
        (202, "long", generate_text(rng, 400_000)),
    ]
    return [*regular, *regular[:2], *edge_cases]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    """Write the pages as WARC files and return the directory and the index rows, sorted by file and offset."""
    folder = tmp_path_factory.mktemp("archive") / "first copy"
    df = documents(spark, pages, PAGE_SCHEMA).selectExpr("*", "1 AS text", "2 AS file")
    return (
        folder,
        write_warc(df, str(folder), CAPTURED_AT, file_bytes=20_000)
        .sort("file", "offset")
        .collect(),
    )


def create_replicas(folder, tmp_path, *names):
    return {name: str(shutil.copytree(folder, tmp_path / name)) for name in names}


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 0xFF
    path.write_bytes(data)


def test_warc_round_trip_with_small_splits(spark, pages, archive):
    folder, index = archive
    records = (
        read_warc(spark, str(folder), split_bytes=15_000)
        .sort("file", "offset")
        .collect()
    )
    assert [(row.file, row.offset) for row in records] == [
        (row.file, row.offset) for row in index
    ]
    actual = [
        (
            row.headers.get("page-id", "None"),
            row.headers.get("warc-target-uri"),
            row.block,
        )
        for row in records
    ]
    assert sorted(actual) == sorted(
        (str(page_id), url, (html or "").encode()) for page_id, url, html in pages
    )
    assert gzip.decompress((folder / index[0].file).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )


def test_audit_finds_no_corruption_in_identical_or_empty_replicas(
    spark, archive, tmp_path
):
    assert (
        audit_replicas(spark, create_replicas(archive[0], tmp_path, "a", "b")).collect()
        == []
    )
    assert write_warc(
        documents(spark, [], PAGE_SCHEMA), str(tmp_path / "empty"), CAPTURED_AT
    ).isEmpty()
    assert (
        audit_replicas(
            spark, {"a": str(tmp_path / "empty"), "b": str(tmp_path / "absent")}
        ).collect()
        == []
    )


def test_majority_vote_locates_each_corruption_type(spark, archive, tmp_path):
    folder, index = archive
    replicas = create_replicas(folder, tmp_path, "a", "b", "c")
    names = sorted({row.file for row in index})
    rows_by_file = sorted(
        ([row for row in index if row.file == name] for name in names),
        key=len,
        reverse=True,
    )
    flipped, truncated, renamed, bad_header = rows_by_file[:4]
    corrupt_byte(
        tmp_path / "a" / flipped[3].file, flipped[3].offset + flipped[3].length - 9
    )
    with (tmp_path / "b" / truncated[0].file).open("r+b") as file:
        file.truncate(truncated[-2].offset)
    shutil.move(tmp_path / "c" / renamed[0].file, tmp_path / "c" / "stray.warc.gz")
    corrupt_byte(tmp_path / "b" / bad_header[2].file, bad_header[2].offset)

    expected = [
        ("a", *flipped[3][1:3], "altered"),
        *(("b", *row[1:3], "missing") for row in truncated[-2:]),
    ]
    expected += [
        ("b", *bad_header[1][1:3], "altered"),
        ("b", *bad_header[2][1:3], "missing"),
    ]
    for row in renamed:
        expected += [
            ("c", row.file, row.offset, "missing"),
            ("c", "stray.warc.gz", row.offset, "unexpected"),
        ]
    actual = MerkleForest.build(
        spark, replicas, range_bytes=2048, fan_out=8, split_bytes=500_000
    ).damaged_records()
    assert sorted(row[:4] for row in actual.collect()) == sorted(expected)


def test_audit_traverses_only_corrupted_branch_in_uncompressed_archive(
    spark, archive, tmp_path
):
    folder, index = archive
    data = b"".join(
        gzip.decompress((folder / name).read_bytes())
        for name in sorted({row.file for row in index})
    )
    for name in "ab":
        (tmp_path / name / "2024").mkdir(parents=True)
        (tmp_path / name / "2024" / "all.warc").write_bytes(data)
    corrupt_offset = data.index(b"<p>", data.index(b"http://example.org/77\r\n"))
    corrupt_byte(tmp_path / "b" / "2024" / "all.warc", corrupt_offset)

    forest = MerkleForest.build(
        spark, {name: str(tmp_path / name) for name in "ab"}, range_bytes=4096
    )
    record_offset = data.rindex(b"WARC/1.1", 0, corrupt_offset)
    assert [row.branch for row in forest.suspect_ranges().collect()] == [
        ("2024/all.warc", record_offset // 4096)
    ]
    (damaged,) = forest.damaged_records().collect()
    assert (damaged.replica, damaged.offset, damaged.url) == (
        "b",
        record_offset,
        "http://example.org/77",
    )
