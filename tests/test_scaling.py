"""Test that the code paths for large and skewed data preserve results and balance partitions."""

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import joins, vocabulary
from loanrisk.operators.quantiles import exact_medians
from loanrisk.operators.running import running_totals, small_running_totals
from loanrisk.plans import (
    categories,
    categories_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
)
from loanrisk.sources.book import BOOK, initialize_book
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_feed, read_loans
from loanrisk.streaming import monitors, monitors_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    get_downstream_operators,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(20_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id % 499) AS key", "id", "id % 5 AS n"
    )


def test_running_totals_distribute_hot_key_and_match_window_function(
    skewed, configured
):
    with configured(CLUSTER_LIKE_SETTINGS):
        totals_df = running_totals(skewed, ["key"], F.desc("id"), ["n"])
        assert_same_rows(
            totals_df, small_running_totals(skewed, ["key"], F.desc("id"), ["n"])
        )
        assert largest_partition_share(totals_df.where("running_n <= total_n")) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, skewed, configured, how
):
    lookup_df = spark.range(800).selectExpr("id % 400 AS key", "id AS value")
    df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    with configured(CLUSTER_LIKE_SETTINGS):
        salted_df = joins.salted_join(df, lookup_df, "key", how)
        unsalted_df = df.join(lookup_df, "key", how)
        assert_same_rows(salted_df, unsalted_df)
        assert (
            largest_partition_share(salted_df)
            < 0.2
            < largest_partition_share(unsalted_df)
        )


@pytest.mark.parametrize(
    "value",
    ["struct(struct(text))", "binary(text)", "map(1, text)", "struct(array(text))"],
)
def test_measured_size_includes_nested_and_binary_values(spark, value):
    df = (
        spark.range(10)
        .selectExpr("repeat('x', 9999) AS text")
        .selectExpr(f"{value} AS value")
    )
    assert 99_990 < joins.measure_size_bytes(df) < 101_000


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, configured, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"repeat('x', {length}) AS text")
        for length in (9, 9999)
    )
    with configured(CLUSTER_LIKE_SETTINGS):
        assert "Broadcast" in plan_of(joins.lookup_join(skewed, small_df, "key"))
        assert "Broadcast" not in plan_of(joins.lookup_join(skewed, large_df, "key"))


def test_merge_avoids_shuffling_bucketed_rows_and_keeps_hot_key_distributed(
    spark, small_dir, configured
):
    store = Store(spark)
    loans_df = read_loans(spark, small_dir).repartition(32)
    with configured(
        {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "5000"}
    ):
        initialize_book(
            store, loans_df.withColumn("id", F.expr("if(hash(id) % 2 = 0, -1, id)"))
        )
        with store.update() as txn:
            BOOK.add(txn, read_feed(spark, small_dir))
        merged_df = BOOK.read(store.current())
        (operators,) = get_downstream_operators(
            merged_df, "FileScan .*description.*Bucketed: true"
        )
        assert not {"Exchange", "Sort"} & set(operators)
        assert largest_partition_share(merged_df) < 0.2


def test_exact_medians_match_builtin_median(skewed):
    df = skewed.withColumn("value", F.expr("nullif(id * id % 101, 7)"))
    assert_same_rows(
        exact_medians(df, ["key"], "value"), df.groupBy("key").agg(F.median("value"))
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (categories.encode_categories, categories_sql.ENCODE_CATEGORIES),
        (categories.encode_titles, categories_sql.ENCODE_TITLES),
        (features.feature_slots, features_sql.FEATURE_SLOTS),
        (profiles.late_rate_by_category, profiles_sql.LATE_RATE_BY_CATEGORY),
        (refresh.loan_book_upsert, refresh_sql.MERGED_BOOK),
        (refresh.vocabulary_extend, refresh_sql.EXTENDED_VOCABULARY),
        (refresh.features_refresh, refresh_sql.REFRESHED_FEATURES),
        (monitors.stream_unseen_categories, monitors_sql.UNKNOWN_FEED_CATEGORIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_without_broadcast_or_inlining(
    spark, odd_dir, configured, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "MAX_INLINE_TOKENS", 1)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_feature_set_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, small_dir
):
    plan = plan_of(features.features_core4(spark, small_dir))
    read_schema = "id:bigint,loan_amnt:double,funded_amnt:double,annual_inc:string,loan_status:string,dti:string"
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert "PushedFilters: [IsNotNull(loan_status), Not(In(loan_status" in plan
    assert "Exchange" not in plan and "from_json" not in plan
