"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id
from tests.helpers import bag, make_blacklist_df, make_fact_df, hour_at, make_ledger_df
from viewtally.catalog import QUERIES
from viewtally.jobs.prepare import import_tables
from viewtally.operators.blacklist import drop_blacklisted, filter_blacklisted
from viewtally.operators.hours import scan_hours
from viewtally.operators.joins import BROADCAST_SETTING
from viewtally.operators.ranking import top_k


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_aggregates_and_limits_before_shuffling(spark, sample_folder):
    plan = get_executed_plan(QUERIES["top_pages_per_domain"](spark, sample_folder))
    steps = re.findall(
        r"Exchange hash|25, Partial|partial_sum|BroadcastHashJoin", plan
    )[::-1]
    shuffle = "Exchange hash"
    partial_limit = "25, Partial"
    assert steps == [
        "BroadcastHashJoin",
        "partial_sum",
        shuffle,
        partial_limit,
        shuffle,
    ]


def count_shuffled_rows(df) -> list[int]:
    """Run a query and return the number of rows written by each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


def test_large_blacklist_join_shuffles_only_prefilter_matches(spark, configure):
    configure({BROADCAST_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    df = spark.range(100_000).selectExpr("nullif(string(id), '500') AS page")
    allowed_df = drop_blacklisted(
        df, make_blacklist_df(spark, *map(str, range(100)), None)
    )
    assert re.search(r"SortMergeJoin \[page#\d+, _salt", get_executed_plan(allowed_df))
    assert (
        100 <= max(count_shuffled_rows(allowed_df)) < 3000
        and allowed_df.count() == 99_900
    )


def test_skewed_key_with_identical_rows_is_spread_across_partitions(spark, configure):
    configure({BROADCAST_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 32_000, 1, 32).selectExpr("if(id < 0, 'Other', 'Hot') AS page")
    blacklisted_df = filter_blacklisted(df, make_blacklist_df(spark, "Hot"))
    rows_per_partition = bag(blacklisted_df.select(spark_partition_id()))
    assert (
        rows_per_partition.total() == 32_000
        and max(rows_per_partition.values()) <= 16_000
    )


def test_last_domains_report_filters_before_aggregating(spark, sample_folder):
    plan = get_executed_plan(QUERIES["report_last_domains"](spark, sample_folder))
    assert plan.index("partial_sum(page_view_count") < plan.index("LeftSemi")


def test_rolling_day_reuses_materialized_half_day_table(spark, sample_folder):
    assert "FileScan" not in get_executed_plan(
        QUERIES["top_pages_rolling_day"](spark, sample_folder)
    )


@pytest.mark.parametrize(
    "name",
    [
        "hour_slots",
        "drop_blacklisted",
        "request_coverage",
        "top_pages_rolling_day",
        "site_hour_profile",
        "traffic_rollup",
        "traffic_concentration",
        "domain_traffic_drops",
        "page_view_spikes",
        "flat_traffic_suspects",
        "top_title_words",
        "domain_title_overlap",
        "approx_heavy_pages",
        "fit_popularity_law",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_folder, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_folder))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )


def test_request_json_is_parsed_once(spark, sample_folder):
    assert (
        get_executed_plan(QUERIES["request_coverage"](spark, sample_folder)).count(
            "from_json"
        )
        == 1
    )


def test_request_coverage_prunes_page_column(spark, sample_folder):
    plan = get_executed_plan(QUERIES["request_coverage"](spark, sample_folder))
    assert "ReadSchema: struct<date:int,hour:int,page_view_count:int>" in plan


def test_reading_one_hour_lists_only_its_partition(spark, store):
    hours = [hour_at(offset) for offset in range(3)]
    fact_df = make_fact_df(spark, [(*hour, "en", "A", 1) for hour in hours])
    import_tables(store, fact_df, make_ledger_df(spark, hours))
    (file,) = store.rows(make_ledger_df(spark, hours[1:2])).inputFiles()
    assert "/date=20210501/hour=1/" in file


def test_scan_hours_pushes_down_partition_filters(spark, store):
    hours = [hour_at(1), hour_at(2), hour_at(25), hour_at(26), (99991231, 23)]
    import_tables(store, make_fact_df(spark, [(*hour, "en", "A", 1) for hour in hours]))
    selected_hours = [hours[0], *hours[3:]]
    df = scan_hours(store.fact.read(), make_ledger_df(spark, selected_hours))
    assert re.search(r"PartitionFilters: \[date#\d+ IN", get_executed_plan(df))
    assert bag(df, "date", "hour") == bag(selected_hours)


def test_top_k_ranks_in_two_stages_for_large_k(spark):
    df = spark.range(5000).withColumn("group", lit("hot"))
    top_df = top_k(df, ["group"], [desc("id")], k=1500)
    assert get_executed_plan(top_df).count("Window [") == 2
    assert bag(top_df, "rank", "id") == bag(
        (rank, 5000 - rank) for rank in range(1, 1501)
    )
