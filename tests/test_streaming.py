"""Test that streaming and merge results are unaffected by out-of-order data, restarts and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from loanrisk.models.forecaster import Forecaster
from loanrisk.operators.frames import create_small_df
from loanrisk.plans import refresh, refresh_sql
from loanrisk.plans.common_sql import FEATURES
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.schema import LOAN_SCHEMA
from loanrisk.sources import changing, tables
from loanrisk.sources.book import BOOK
from loanrisk.sources.store import Store
from loanrisk.streaming import forecasts, ingest, monitors, monitors_sql, retraining
from tests.brute_force import ReferenceBook
from tests.builders import (
    append_table_file,
    make_df,
    make_loan,
    make_edge_case_tables,
    make_feed_record,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a runner that feeds a streaming job the edge-case tables in four batches and injects two crashes.

    One crash occurs just before a batch is published and one just after, before Spark commits it to the checkpoint.
    The runner returns the final result and the output store.
    """
    monkeypatch.setattr(changing, "MAX_PENDING_BATCHES", 2)
    edge_case_tables = make_edge_case_tables()
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(
        tmp_path / "data",
        loans=edge_case_tables["loans"],
        scorecards=edge_case_tables["scorecards"],
    )
    original_publish = HadoopFileSystem.publish_text

    def crash_before_publish(fs, path, text):
        raise InterruptedError("crash")

    def crash_after_publish(fs, path, text):
        original_publish(fs, path, text)
        raise InterruptedError("crash")

    def run(job):
        for step, crash_fn in enumerate(
            [None, crash_after_publish, crash_before_publish, None]
        ):
            for table_name in ("loan_feed", "bureau_scores"):
                append_table_file(
                    data_dir, table_name, edge_case_tables[table_name][step::4]
                )
            if crash_fn:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash"
                ):
                    patch.setattr(HadoopFileSystem, "publish_text", crash_fn)
                    job(spark, data_dir, output_dir)
            result = job(spark, data_dir, output_dir)
        return result, Store(spark, output_dir)

    return run


@pytest.mark.parametrize(
    "job, sql",
    [
        (ingest.stream_book_upsert, refresh_sql.MERGED_BOOK),
        (monitors.stream_class_distribution, monitors_sql.LIVE_CLASS_DISTRIBUTION),
        (monitors.stream_daily_funnel, monitors_sql.DAILY_FUNNEL),
        (monitors.stream_unseen_categories, monitors_sql.UNKNOWN_FEED_CATEGORIES),
        (monitors.stream_scorecard_confusion, monitors_sql.LIVE_SCORECARD_CONFUSION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_final_streaming_result_matches_batch(run_roughly, odd_dir, job, sql):
    result, _ = run_roughly(job)
    assert_matches_sql(result, sql, odd_dir)


def test_valid_open_records_are_scored_exactly_once_and_match_batch(
    spark, run_roughly, odd_dir
):
    result, store = run_roughly(forecasts.stream_score_open_loans)
    valid_records = (
        ReferenceBook(odd_dir)
        .feed.query("cohort == 'open'")
        .dropna(subset=FEATURES["mixed20"])
    )
    assert [row[0] for row in to_sorted_rows(result)] == sorted(valid_records.record_id)
    feed_df = tables.read_feed(spark, odd_dir).distinct()
    batch_scores_df = Forecaster.load(store.current()).score_open(
        feed_df, keep=["record_id", "id", "changed_at"]
    )
    assert_same_rows(result, batch_scores_df.select(result.columns))


def test_streaming_forecast_matches_predictions_on_final_book(
    spark, run_roughly, odd_dir
):
    result, store = run_roughly(forecasts.stream_repayment_forecast)
    open_loans = (
        ReferenceBook(odd_dir)
        .after_feed()
        .query("cohort == 'open'")[FEATURES["mixed20"]]
    )
    valid_loans = open_loans.dropna()
    features_df = create_small_df(
        spark,
        valid_loans.to_numpy().tolist(),
        ", ".join(f"{name} double" for name in valid_loans),
    )
    n_late = (
        Forecaster.load(store.current())
        .model.predict(features_df)
        .where("prediction = 1")
        .count()
    )
    assert to_sorted_rows(result) == [
        (
            len(valid_loans) - n_late,
            n_late,
            len(valid_loans),
            len(open_loans) - len(valid_loans),
        )
    ]


def test_retrained_model_is_promoted_after_concept_drift(spark, tmp_path):
    def make_outcome(loan_id, dti_threshold):
        dti = loan_id % 20
        return {
            "id": loan_id,
            "dti": str(dti),
            "loan_status": "Default" if dti > dti_threshold else "Fully Paid",
        }

    purpose_loans = [
        make_loan(id=-i, purpose=f"purpose {i}", dti=None) for i in range(1, 20)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        loans=[*purpose_loans, *(make_loan(**make_outcome(i, 15)) for i in range(100))],
    )
    first, second, third = (
        make_feed_record(i, id=i, loan_status="Current", dti="10")
        for i in (9001, 9002, 9003)
    )
    drifted_records = [
        make_feed_record(i, **make_outcome(i, 5)) for i in range(100, 500)
    ]
    stable_records = [
        make_feed_record(i, **make_outcome(i, 5)) for i in range(500, 600)
    ]
    for batch in ([first, *drifted_records], [first, second, *stable_records], [third]):
        append_table_file(data_dir, "loan_feed", batch)
        predictions_df = retraining.stream_model_retraining(
            spark, data_dir, str(tmp_path / "output")
        )

    assert to_sorted_rows(
        predictions_df.select("record_id", "model_version", "forecast")
    ) == [
        (9001, 1, "repay"),
        (9002, 2, "late"),
        (9003, 2, "late"),
    ]
    comparisons_df = Store(spark, str(tmp_path / "output")).read("comparisons")
    assert to_sorted_rows(
        comparisons_df.where("in_service").select("challenger", "model_version")
    ) == [(2, 2), (3, 2)]


def test_duplicate_and_stale_records_do_not_trigger_retraining(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", loans=[make_loan(id=i) for i in range(100)]
    )
    outcomes = [
        make_feed_record(i, hours=2, id=i, loan_status="Default") for i in range(20)
    ]
    stale_records = [make_feed_record(100 + i, hours=1, id=i) for i in range(20)]
    for batch in (outcomes, outcomes + stale_records):
        append_table_file(data_dir, "loan_feed", batch)
        retraining.stream_model_retraining(spark, data_dir, str(tmp_path / "output"))
    comparisons_df = Store(spark, str(tmp_path / "output")).read("comparisons")
    assert to_sorted_rows(comparisons_df.select("challenger").distinct()) == [(2,)]


def test_micro_batch_updates_only_affected_state_rows(spark, tmp_path):
    feed = [make_feed_record(i, id=i * 5000, loan_status="Current") for i in range(300)]
    data_dir = write_tables(tmp_path / "data", loan_feed=feed)
    store = Store(spark, str(tmp_path / "output"))
    for batch in ([], [make_feed_record(999, hours=1, id=0, loan_status="Default")]):
        append_table_file(data_dir, "loan_feed", batch)
        query = monitors.start_class_counts_query(
            tables.stream_feed(spark, data_dir), store
        )
        query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (
        state_metrics.numRowsTotal,
        state_metrics.numRowsUpdated,
        store.current().names(),
    ) == (300, 1, ["classes"])
    assert to_sorted_rows(store.read("classes")) == [("Current", 299), ("Late", 1)]


def test_rejects_checkpoint_out_of_sync_with_tables(spark, odd_dir, tmp_path):
    with Store(spark, str(tmp_path)).update() as txn:
        txn.notes["last_batch"] = 7
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its tables at 7"
    ):
        monitors.stream_class_distribution(spark, odd_dir, str(tmp_path))


def test_running_query_updates_class_counts_on_status_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    store = Store(spark, str(tmp_path / "output"))
    query = monitors.start_class_counts_query(
        tables.stream_feed(spark, data_dir), store, interval="100 milliseconds"
    )
    steps = [
        (make_feed_record(1, hours=1, loan_status="Current"), [("Current", 1)]),
        (make_feed_record(2, hours=3, loan_status="Default"), [("Late", 1)]),
        (make_feed_record(3, hours=2, loan_status="Fully Paid"), [("Late", 1)]),
        (make_feed_record(4, hours=3, loan_status=None), []),
    ]
    try:
        for record, expected_counts in steps:
            append_table_file(data_dir, "loan_feed", [record])
            query.processAllAvailable()
            assert to_sorted_rows(store.read("classes")) == expected_counts
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job, sql",
    [
        (refresh.loan_book_upsert, refresh_sql.MERGED_BOOK),
        (refresh.features_refresh, refresh_sql.REFRESHED_FEATURES),
        (refresh.vocabulary_extend, refresh_sql.EXTENDED_VOCABULARY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_merge_is_idempotent_on_partial_feed_replay(spark, odd_dir, tmp_path, job, sql):
    job(spark, odd_dir, str(tmp_path / "output"))
    partial_feed_dir = write_tables(
        tmp_path / "data", loan_feed=make_edge_case_tables()["loan_feed"][::2]
    )
    assert_matches_sql(
        job(spark, partial_feed_dir, str(tmp_path / "output")), sql, odd_dir
    )


def test_upsert_overwrites_all_columns(spark, tmp_path):
    nulled_loan = {**dict.fromkeys(LOAN_SCHEMA.names), "id": 1}
    feed = [
        make_feed_record(1, **nulled_loan),
        make_feed_record(2, id=3, description="new"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        loans=[make_loan(id=1), make_loan(id=1), make_loan(id=2)],
        loan_feed=feed,
    )
    refresh.loan_book_upsert(spark, data_dir, str(tmp_path / "output"))
    book_df = BOOK.read(Store(spark, str(tmp_path / "output")).current())
    assert_same_rows(
        book_df.select(LOAN_SCHEMA.names),
        make_df(
            spark, [nulled_loan, make_loan(id=2), make_loan(id=3, description="new")]
        ),
    )
