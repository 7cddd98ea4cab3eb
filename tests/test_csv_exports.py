"""Tests for reading CSV exports. The files are synthetic and include deliberately malformed lines."""

import csv
import gzip

import pytest

from loanrisk import cli
from loanrisk.feature_sets import REQUIRED_COLUMNS
from loanrisk.operators import joins
from loanrisk.plans import exports
from loanrisk.plans.common_sql import WITH_BOOK
from loanrisk.runtime.workspace import materialize
from loanrisk.schema import LOAN_SCHEMA
from loanrisk.sources import csv_exports
from loanrisk.sources.csv_exports import CsvExports, read_lines, rejected_lines
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans
from loanrisk.streaming.ingest import stream_csv_ingest
from tests.brute_force import ReferenceBook
from tests.builders import make_df, make_loan, write_csv, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_rows,
    get_downstream_operators,
)

MALFORMED_FILES = {
    "mixed.csv": "\n".join(
        [
            "",
            "   ",
            "title,id,loan_amnt,title,extra",
            '"a ""b"", c",1, 5 ,ignored,x\r',
            '"",+2,junk\r,3,1e2,,,surplus',
            'un"quoted,4',
            '"text after" quote,5',
            '"broken over',
            'two lines",6',
            "title,id,loan_amnt,title,extra",
            "no id,",
            "spaced id, 7",
            "huge id,9223372036854775808",
            "\t",
            " kept ,8,7,,3000000000",
            " kept ,8,7,,3000000000",
        ]
    ),
    "bad header+1%.csv": 'id,"title\n1,fine\nid,"title\n',
    "blank.csv": " \n\n",
    "header only.csv": ",".join(["id", *REQUIRED_COLUMNS]),
    "2015/more.csv": '"id","","no ""value""",big\n9,NaN,,-2147483649\n10,1e999',
}


@pytest.fixture(scope="module")
def broken_folder(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("broken")
    for name, text in MALFORMED_FILES.items():
        (csv_dir / name).parent.mkdir(exist_ok=True)
        (csv_dir / name).write_bytes(text.encode())
    return str(csv_dir)


@pytest.fixture(scope="module")
def exported(spark, small_dir, tmp_path_factory):
    """Write a loan book as Parquet and in three CSV dialects. CSV cannot distinguish empty strings from nulls."""
    loans_df = (
        read_loans(spark, small_dir)
        .replace("", None)
        .replace([float("nan"), float("inf")], None)
    )
    loans = loans_df.toArrow().to_pylist()
    csv_dir = tmp_path_factory.mktemp("exports")
    write_csv(csv_dir / "plain.csv", loans[0::3])
    write_csv(
        csv_dir / "quoted.csv", loans[1::3], quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    write_csv(
        csv_dir / "reordered.csv", loans[2::3], ["branch", *reversed(LOAN_SCHEMA.names)]
    )
    return str(csv_dir), write_tables(tmp_path_factory.mktemp("tables"), loans=loans)


def test_loans_round_trip_through_csv_even_when_files_are_split(
    spark, exported, configured
):
    csv_path, data_dir = exported
    with configured({"spark.sql.files.maxPartitionBytes": "9000"}):
        ingested = exports.csv_ingest(spark, csv_path)
    assert ingested.schema == LOAN_SCHEMA
    assert_same_rows(ingested, read_loans(spark, data_dir))


def test_ingest_quarantines_malformed_lines_and_is_idempotent(
    spark, broken_folder, tmp_path
):
    exports.csv_ingest(spark, broken_folder, str(tmp_path))
    loans = exports.csv_ingest(spark, broken_folder, str(tmp_path))
    assert to_sorted_rows(loans.select("id", "title", "loan_amnt")) == [
        (1, 'a "b", c', 5.0),
        (2, None, None),
        (3, None, 100.0),
        *2 * [(8, " kept ", 7.0)],
        (9, None, None),
        (10, None, None),
    ]
    bad_quoting = [
        'un"quoted,4',
        '"text after" quote,5',
        '"broken over',
        'two lines",6',
    ]
    bad_id = [
        "title,id,loan_amnt,title,extra",
        "no id,",
        "spaced id, 7",
        "huge id,9223372036854775808",
        "\t",
    ]
    assert to_sorted_rows(Store(spark, str(tmp_path)).read("quarantine")) == sorted(
        [
            *(("mixed.csv", "quoting", line) for line in bad_quoting),
            *(("mixed.csv", "id", line) for line in bad_id),
            ("bad header+1%.csv", "id", "1,fine"),
            ("bad header+1%.csv", "quoting", 'id,"title'),
        ]
    )


def test_results_are_independent_of_file_split_boundaries(
    spark, broken_folder, configured
):
    def read_results():
        source = CsvExports.read(spark, broken_folder)
        return to_sorted_rows(source.loans()), to_sorted_rows(
            rejected_lines(source.parsed())
        )

    expected = read_results()
    with configured({"spark.sql.files.maxPartitionBytes": "4"}):
        assert read_results() == expected


def test_file_audit_accounts_for_every_record(spark, broken_folder):
    all_required = ",".join(sorted(REQUIRED_COLUMNS))
    assert to_sorted_rows(exports.csv_file_audit(spark, broken_folder)) == [
        ("bad header+1%.csv", 2, 0, 1, 1, 0, 0, all_required),
        ("blank.csv", 0, 0, 0, 0, 0, 0, all_required),
        ("header only.csv", 0, 0, 0, 0, 0, 0, ""),
        ("mixed.csv", 14, 5, 4, 5, 1, 1, all_required.replace("loan_amnt,", "")),
        ("more.csv", 2, 2, 0, 0, 1, 0, all_required),
    ]


def test_types_are_inferred_from_all_accepted_values(spark, broken_folder):
    assert to_sorted_rows(exports.csv_schema_inference(spark, broken_folder)) == [
        ("", "string", 2, 1),
        ("big", "bigint", 1, 0),
        ("extra", "string", 3, 1),
        ("id", "int", 7, 0),
        ("loan_amnt", "string", 5, 1),
        ('no "value"', "string", 0, 0),
        ("title", "string", 3, 3),
    ]


def test_all_columns_are_stored_in_their_inferred_types_with_or_without_ids(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'id,a.b,file_name,\n1,5,"é ""y"""\n"id",a.b,file_name,\n, 1e1 ,,x\nun"quoted\n'
    )
    (input_dir / "b.csv").write_text("ID,a.b\n3000000000,-Infinity\n")
    (input_dir / "c.csv").write_text("unused\n")
    assert to_sorted_rows(
        exports.csv_typed_table(spark, str(input_dir), output_dir)
    ) == [
        ("a.csv", "ID", "bigint", 2, 0, None, None, None),
        ("a.csv", "a.b", "double", 2, 2, 5.0, 10.0, None),
        ("a.csv", "file_name", "string", 2, 1, None, None, 5),
        ("a.csv", "id", "int", 2, 1, 1.0, 1.0, None),
        ("b.csv", "ID", "bigint", 1, 1, 3e9, 3e9, None),
        ("b.csv", "a.b", "double", 1, 1, None, None, None),
        ("b.csv", "file_name", "string", 1, 0, None, None, None),
        ("b.csv", "id", "int", 1, 0, None, None, None),
    ]
    assert to_sorted_rows(Store(spark, output_dir).read("quarantine")) == [
        ("a.csv", "quoting", 'un"quoted')
    ]
    assert exports.csv_typed_table(spark, str(input_dir / "c.csv")).isEmpty()


def test_forecast_export_returns_every_line_in_order_with_a_forecast_or_skip_reason(
    spark, tmp_path, configured
):
    historical = [
        make_loan(id=n, grade="AB"[n % 2], loan_status=["Fully Paid", "Default"][n % 2])
        for n in range(40)
    ]
    current = [
        make_loan(loan_status="Current", **overrides)
        for overrides in ({"grade": "A"}, {"purpose": "new"}, {"dti": "?"})
    ]
    path = tmp_path / "in" / "anonymous.csv"
    write_csv(
        path, [*current, make_loan()], list(REQUIRED_COLUMNS), lineterminator="\n"
    )
    header, *records = path.read_text().splitlines()
    lines = [*records, header, ' un"quoted, ', "4 loans"]
    path.write_text("\n \n".join(["", header, *lines]))

    with configured({"spark.sql.files.maxPartitionBytes": "300"}):
        history_dir = write_tables(tmp_path / "data", loans=historical)
        output_dir = str(tmp_path / "out")
        result = exports.csv_forecast_export(
            spark, str(path), history_dir, output=output_dir
        )
    reasons = ["unusable", "not_open", "not_open", "bad_quoting", "not_open"]
    expected = [
        ("scored", 0, "repay"),
        ("scored", 1, "late"),
        *((reason, None, None) for reason in reasons),
    ]
    assert to_sorted_rows(result) == [
        ("anonymous.csv", record_no, *row)
        for record_no, row in enumerate(expected, start=1)
    ]
    files = (tmp_path / "out" / "forecast_csv").rglob("*.csv")
    output_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [
        row["line"] for row in sorted(output_rows, key=lambda row: row["record_no"])
    ] == lines


def test_lines_are_neither_sorted_nor_shuffled_with_up_to_a_million_files(
    spark, tmp_path, monkeypatch, configured
):
    n_files, captured_dfs = 100, []
    for index in range(n_files):
        write_csv(tmp_path / f"an_export_with_a_long_name_{index}.csv", [make_loan()])
    monkeypatch.setattr(
        joins, "MAX_BROADCAST_BYTES", joins.MAX_BROADCAST_BYTES * n_files // 1_000_000
    )
    monkeypatch.setattr(
        csv_exports,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parsed = CsvExports(read_lines(spark, str(tmp_path))).parsed()
        (header_ops,), (record_ops,) = (
            get_downstream_operators(df, "FileScan text")
            for df in (captured_dfs[0], parsed)
        )
    assert set(header_ops[: header_ops.index("Exchange")]) == {
        "Project",
        "ObjectHashAggregate",
    }
    assert set(record_ops) <= {
        "Project",
        "Filter",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }


def test_file_backlog_is_ingested_in_size_limited_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "MAX_BATCH_BYTES", 1)
    for index in range(2):
        write_csv(tmp_path / "in" / f"{index}.csv", [make_loan(id=index)])
    assert (
        stream_csv_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out")).count()
        == 2
    )
    assert Store(spark, str(tmp_path / "out")).current().notes["last_batch"] == 1


def test_reads_long_fields_compressed_files_and_multipart_exports(spark, tmp_path):
    long_text = 'a "quoted", word ' * 20_000
    write_csv(tmp_path / "long.csv", [make_loan(id=1, description=long_text)])
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"description,id\npacked,2\n")
    )
    parts_dir = tmp_path / "file_name=a%3Ab.csv"
    parts_dir.mkdir()
    for name, text in {
        "part-8": "\n",
        "part-9": "id,description\n3,head\n",
        "part-10": "4,tail\n",
    }.items():
        (parts_dir / name).write_text(text)
    loans = CsvExports.read(spark, str(tmp_path)).loans(
        ["id", "file_name", "description"]
    )
    assert to_sorted_rows(loans) == [
        (1, "long.csv", long_text),
        (2, "packed.csv.gz", "packed"),
        (3, "a:b.csv", "head"),
        (4, "a:b.csv", "tail"),
    ]


def test_reads_export_without_ids(spark, tmp_path):
    loans = [make_loan(dti="1"), make_loan(dti="2"), make_loan(dti="2")]
    write_csv(tmp_path / "anonymous.csv", loans, list(REQUIRED_COLUMNS))
    source = CsvExports.read(spark, str(tmp_path / "anonymous.csv"), ignore_ids=True)
    assert_same_rows(
        source.loans().select(*REQUIRED_COLUMNS),
        make_df(spark, loans).select(*REQUIRED_COLUMNS),
    )
    assert source.loans().select("id").distinct().count() == 2
    assert rejected_lines(source.parsed()).isEmpty()


def test_class_profile_matches_reference_sql(spark, exported):
    csv_path, data_dir = exported
    reference_sql = f"""{WITH_BOOK}
        SELECT attribute AS section, token AS item, n, code FROM vocabulary
        UNION ALL SELECT 'class', outcome, count(*), NULL FROM history GROUP BY outcome
        UNION ALL SELECT 'rows', 'history', count(*), NULL FROM history
        UNION ALL SELECT 'rows', 'raw', count(*), NULL FROM book"""
    assert_matches_sql(
        exports.csv_class_profile(spark, csv_path), reference_sql, data_dir
    )


def test_stream_ingests_each_file_exactly_once(spark, broken_folder, tmp_path):
    input_dir = tmp_path / "inbox"
    stream_output = str(tmp_path / "stream")
    batch_output = str(tmp_path / "batch")
    (input_dir / "2015").mkdir(parents=True)
    assert stream_csv_ingest(spark, str(input_dir), stream_output).isEmpty()
    for new_files in (list(MALFORMED_FILES)[3:], list(MALFORMED_FILES)[:3], []):
        for name in new_files:
            (input_dir / name).write_bytes(MALFORMED_FILES[name].encode())
        stream_csv_ingest(spark, str(input_dir), stream_output)
    stream_store = Store(spark, stream_output)
    assert_same_rows(
        stream_store.read("loans").drop("file_name"),
        exports.csv_ingest(spark, broken_folder, batch_output),
    )
    assert_same_rows(
        stream_store.read("quarantine"), Store(spark, batch_output).read("quarantine")
    )


def test_report_covers_nine_models_and_all_usable_loans(spark, exported, tmp_path):
    csv_path, data_dir = exported
    book = ReferenceBook(data_dir)
    report = exports.loan_risk_report(spark, csv_path, str(tmp_path)).collect()
    assert len({(row.feature_set, row.algorithm) for row in report}) == len(report) == 9
    for row in report:
        train, test = (
            book.history(row.feature_set, split) for split in ("train", "test")
        )
        assert (row.n_raw, row.n_history) == (
            len(book.rows),
            (book.rows.cohort == "history").sum(),
        )
        assert (row.n_train, row.n_test, row.n_test_late) == (
            len(train),
            len(test),
            (test.label == 1).sum(),
        )
        assert (row.tp + row.fn, row.fp + row.tn) == (
            row.n_test_late,
            row.n_test - row.n_test_late,
        )
        assert row.recall == row.tp / row.n_test_late and row.half_f1 == pytest.approx(
            row.f1 / 2
        )
        assert row.n_late + row.n_repay == row.n_scored == len(book.open())
    snapshot = Store(spark, str(tmp_path)).current()
    assert (
        snapshot.names()
        == "classes confusions forecast metrics rejected_lines row_counts vocabulary".split()
    )
    assert snapshot.read("rejected_lines").isEmpty()


def test_report_counts_rejected_lines_by_reason(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "good.csv", [make_loan(id=loan_id) for loan_id in range(10)]
    )
    (tmp_path / "in" / "mixed.csv").write_text(MALFORMED_FILES["mixed.csv"])
    exports.loan_risk_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_sorted_rows(
        Store(spark, str(tmp_path / "out")).read("rejected_lines")
    ) == [("id", 5), ("quoting", 4)]


def test_jobs_accept_export_without_ids_only_when_ignore_ids_is_set(spark, tmp_path):
    write_csv(
        tmp_path / "anonymous.csv",
        [make_loan(dti="1"), make_loan(dti="2")],
        list(REQUIRED_COLUMNS),
    )
    path = str(tmp_path)
    with pytest.raises(ValueError, match="columns id; .*--ignore-ids"):
        exports.loan_risk_report(spark, path)
    assert [
        exports.csv_ingest(spark, path, ignore_ids=ignore_ids).count()
        for ignore_ids in (False, True)
    ] == [0, 2]
    assert to_sorted_rows(exports.csv_file_audit(spark, path, ignore_ids=True)) == [
        ("anonymous.csv", 2, 2, 0, 0, 0, 0, "")
    ]
    assert ("dti", "int", 2, 0) in to_sorted_rows(
        exports.csv_schema_inference(spark, path, ignore_ids=True)
    )
    assert ("rows", "raw", 2, None) in to_sorted_rows(
        exports.csv_class_profile(spark, path, ignore_ids=True)
    )


def test_report_error_lists_columns_missing_from_all_headers(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [make_loan()],
        [name for name in LOAN_SCHEMA.names if name not in ("dti", "term")],
    )
    write_csv(tmp_path / "b.csv", [make_loan()], ["id", "term"])
    with pytest.raises(ValueError, match="columns dti$"):
        exports.loan_risk_report(spark, str(tmp_path))


@pytest.mark.parametrize("arguments", [[], ["one.csv", "two.csv"]])
def test_report_command_requires_exactly_one_path(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.report(arguments)
    assert exc_info.value.code == 1 and capsys.readouterr().err.startswith("usage:")


def test_cli_runs_job_by_name(spark, broken_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.run_job(["csv_ingest", broken_folder, "--output", str(tmp_path)])
    assert Store(spark, str(tmp_path)).read("loans").count() == 7
