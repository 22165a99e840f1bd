"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from taktline import execution
from taktline.execution import skew_safe_join, materialize, get_shared_dir
from taktline.incremental.backfill import ReportArchive
from taktline.operators.downtime import pivot_downtime_reasons
from taktline.plans.catalog import JOBS
from tests.support import assert_matches_reference_sql

# Jobs whose plans have multiple branches reading the same source table.
BRANCHING_JOBS = [
    "aggregate_downtime",
    "best_machines_per_part",
    "daily_injector_oee",
    "daily_sensor_oee",
    "late_data_restatements",
    "layout_report_blocks",
    "machine_day_oee",
    "machine_reliability",
    "oee_with_real_quality",
    "operator_scorecard",
    "orphan_downtime",
    "stop_episodes",
    "stop_reason_transitions",
    "unusual_machine_days",
    "weekly_oee_summary",
]


def get_executed_plan_nodes(df):
    """Execute the query and return a description of each node in its final plan. A reused exchange counts as one node."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    nodes = []
    while stack:
        node = stack.pop()
        nodes.append(node.simpleString(100))
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(index) for index in range(subplans.size())]
    return nodes


@pytest.fixture(scope="module")
def verbose(scattered):
    scattered.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return scattered


def get_file_scans(nodes):
    """Return the table name and column set of each file scan."""
    matches = (
        re.match(r"FileScan parquet \[(.*?)\].*/(\w+)\.parquet", node) for node in nodes
    )
    return [(scan[2], set(re.findall(r"(\w+)#", scan[1]))) for scan in matches if scan]


@pytest.mark.parametrize("name", BRANCHING_JOBS)
def test_large_tables_are_scanned_once_without_python_udfs_or_cross_joins(
    verbose, messy_plant, side_by_side, name
):
    def check(name):
        nodes = get_executed_plan_nodes(JOBS[name](verbose, messy_plant))
        scan_counts = Counter(
            table
            for table, _ in get_file_scans(nodes)
            if table in ("lots", "stops", "injection_log")
        )
        assert set(scan_counts.values()) == {1}, scan_counts
        assert not [
            node
            for node in nodes
            if re.match(r"\w*(Cartesian|NestedLoop|Python|Pandas)", node)
        ]

    side_by_side(check)


def test_archived_lines_are_materialized_before_splitting_by_table(
    verbose, messy_plant
):
    assert (
        get_file_scans(
            get_executed_plan_nodes(
                JOBS["archive_production_facts"](verbose, messy_plant)
            )
        )
        == []
    )


def test_unused_tables_and_columns_are_pruned(verbose, messy_plant):
    columns_by_table = dict(
        get_file_scans(
            get_executed_plan_nodes(JOBS["low_oee_streaks"](verbose, messy_plant))
        )
    )
    assert "stops" not in columns_by_table
    assert columns_by_table["lots"] == {
        "day_text",
        "machine",
        "part_code",
        "qty",
        "net_s",
        "process_s",
    }
    assert columns_by_table["injection_log"] == {
        "row_seq",
        "day_text",
        "machine",
        "part_name",
        "log_qty",
    }


def test_report_day_filter_is_pushed_down_to_cleaned_table_scans(
    verbose, messy_plant, cleaned_config
):
    report = JOBS["weekly_oee_summary"](verbose, messy_plant, config=cleaned_config)
    nodes = get_executed_plan_nodes(report)
    cleaned_scans = [
        node for node in nodes if node.startswith("FileScan") and "/clean/" in node
    ]
    assert len(cleaned_scans) == 2 and all(
        re.search(r"PushedFilters: .*In\(day", scan) for scan in cleaned_scans
    )
    assert not {"lots", "stops"} & dict(get_file_scans(nodes)).keys()
    assert_matches_reference_sql(report, "weekly_oee_summary", messy_plant)


@pytest.mark.parametrize(
    "name", ["best_machines_per_part", "worst_machines_per_family"]
)
def test_rankings_apply_window_group_limit_before_shuffle(verbose, messy_plant, name):
    assert any(
        re.match("WindowGroupLimit.*Partial", node)
        for node in get_executed_plan_nodes(JOBS[name](verbose, messy_plant))
    )


def test_backfill_does_not_shuffle_by_as_of(verbose, messy_plant, monkeypatch):
    nodes = []
    monkeypatch.setattr(
        ReportArchive,
        "_store",
        lambda _, reports, runs: nodes.extend(get_executed_plan_nodes(reports)),
    )
    JOBS["backfill_reports"](verbose, messy_plant)
    shuffles = [node for node in nodes if node.startswith("Exchange")]
    assert shuffles and not [node for node in shuffles if "as_of" in node]
    assert verbose.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_skew_safe_join_lets_aqe_split_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    key_counts = skewed_df.groupBy("key").count()
    assert any(
        "skew=true" in node
        for node in get_executed_plan_nodes(
            skew_safe_join(skewed_df, key_counts, "key")
        )
    )


def test_pivot_keys_per_partition_stay_bounded_as_cardinality_grows(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_BYTES", 100_000, raising=False)
    for n_keys in (2000, 6000):
        totals = spark.range(n_keys).selectExpr(
            "string(id) AS production_key", "'a' AS reason", "1D AS reason_s"
        )
        rows = (
            pivot_downtime_reasons(totals, ["a", "b"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
        assert Counter((row.parada_a, row.parada_b) for row in rows) == {(1, 0): n_keys}
        assert max(Counter(row.task for row in rows).values()) < 300


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if the executors holding them were lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "name", ["changeover_downtime", "part_identity_clusters", "read_raw_table"]
)
def test_jobs_using_sampling_or_row_numbering_survive_executor_loss(
    scattered, messy_plant, name
):
    result = JOBS[name](scattered, messy_plant)
    result.collect()
    simulate_executor_loss(scattered)
    assert_matches_reference_sql(result, name, messy_plant)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert checkpointed_rdd.getCheckpointFile().get().startswith(get_shared_dir(spark))


def test_size_estimates_do_not_compound_across_materializations(spark):
    df = spark.range(3)
    for _ in range(5):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
