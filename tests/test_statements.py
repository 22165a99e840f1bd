"""Tests that compare each job expressible in SQL against its reference query."""

import pytest

from taktline.plans import steps
from taktline.plans.catalog import JOBS
from taktline.plans.sql import list_sql_jobs
from tests.messy_plant import ALIASES, ROSTER, RUN_TIMES
from tests.support import assert_matches_reference_sql, write_input_tables

MAIN_JOBS = [name for name, job in JOBS.items() if job.__module__ != steps.__name__]


@pytest.fixture(scope="module")
def idle_plant(tmp_path_factory):
    """Return an input directory with a roster, aliases and report runs, but empty source tables."""
    input_dir = tmp_path_factory.mktemp("idle")
    return write_input_tables(
        input_dir,
        roster=ROSTER,
        machine_aliases=ALIASES,
        report_runs=enumerate(RUN_TIMES),
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql_on_messy_data(
    scattered, messy_plant, side_by_side, name
):
    def check(name):
        assert (
            assert_matches_reference_sql(
                JOBS[name](scattered, messy_plant), name, messy_plant
            )
            > 0
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "name", [name for name in list_sql_jobs() if name in MAIN_JOBS]
)
def test_job_matches_reference_sql_on_small_factory_data(
    spark, small_factory, side_by_side, name
):
    def check(name):
        assert (
            assert_matches_reference_sql(
                JOBS[name](spark, small_factory), name, small_factory
            )
            > 0
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "name",
    [
        "scheduled_full_refresh",
        "production_facts",
        "backfill_reports",
        "orphan_downtime",
        "changeover_downtime",
    ],
)
def test_job_matches_reference_sql_on_cleaned_tables(
    spark, messy_plant, cleaned_config, side_by_side, name
):
    def check(name):
        assert_matches_reference_sql(
            JOBS[name](spark, messy_plant, config=cleaned_config), name, messy_plant
        )

    side_by_side(check)
