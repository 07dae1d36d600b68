"""Physical plans: broadcasts where promised, pushed filters, JVM-only CDC path."""

from changeflow.plans import basics, cdc_jobs, stores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_are_broadcast(spark, small):
    text = plan_text(cdc_jobs.cdc_route(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_filters_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = plan_text(basics.filter_predicates(spark, small))
    assert "EqualTo(status,1)" in text
    assert "StringStartsWith(order_no,SO2026)" in text


def test_column_pruning_reads_only_needed_columns(spark, small):
    text = plan_text(basics.agg_group_count(spark, small))
    assert "ReadSchema: struct<pay_channel:string>" in text


def test_merge_plan_has_no_python_and_no_single_partition(spark, small):
    changes = cdc_jobs.wallet_changes(spark, small)
    text = plan_text(cdc_jobs.apply_typed(changes, cdc_jobs.WALLET_SCHEMA, ["wallet_id"]))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert marker not in text
    assert "partial_" in text or "SortAggregate" in text


def test_wide_scan_limits_keys_before_joining(spark, small):
    text = plan_text(stores.wide_scan_range(spark, small))
    assert "TakeOrderedAndProject" in text
