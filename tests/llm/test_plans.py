"""Tests for how the jobs behave on a cluster: physical plans, executor loss and task serialization."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from taktline.llm import jobs, metric_space
from tests.support import assert_rows_equal
from tests.test_physical_plans import get_executed_plan_nodes, simulate_executor_loss


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.license_findings, jobs.token_round_trip]
)
def test_plan_has_one_python_udf_and_no_shuffle(spark, small_factory, job):
    nodes = get_executed_plan_nodes(job(spark, small_factory))
    (python_node,) = (
        node
        for node in nodes
        if node.startswith(("ArrowEvalPython", "BatchEvalPython"))
    )
    assert python_node.count("pythonUDF") == 1 and not [
        node for node in nodes if "Exchange" in node
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.repeated_passage_removal,
        jobs.language_model_scores,
    ],
)
def test_results_are_unchanged_after_executor_loss(scattered, small_factory, job):
    result = job(scattered, small_factory)
    expected = result.collect()
    simulate_executor_loss(scattered)
    assert_rows_equal(result.collect(), expected)


def test_task_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['taktline'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(
        [
            metric_space.summarize_links,
            jobs.bpe.encode_texts,
            jobs.licenses.LicenseScanner,
        ]
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
