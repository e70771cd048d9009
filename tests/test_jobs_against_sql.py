"""Every deterministic job matches its equivalent SQL and uses a scalable physical plan."""

import pytest
from pyspark.sql import SparkSession

from cofre.jobs import Job, all_jobs, get_equivalent_sql
from cofre.runtime import concurrently
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    get_physical_plan,
    written_plans,
)

JOBS = [job for job in all_jobs().values() if get_equivalent_sql(job)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
# These jobs publish and read back fixed table names in a catalog shared by all sessions.
SERIAL_JOBS = ("build_marts", "publish_catalog")


@pytest.fixture(scope="module")
def cases(
    spark, sample_data, awkward_extract, empty_extract
) -> dict[str, SparkSession]:
    """Map each of the three extracts to its own session so they can run concurrently.

    Automatic broadcast joins are disabled for the edge-case extract to mimic a large input.
    """
    extracts = (str(sample_data / "sf0.001"), awkward_extract, empty_extract)
    sessions = {data_dir: spark.newSession() for data_dir in extracts}
    for key, value in NO_BROADCAST.items():
        sessions[awkward_extract].conf.set(key, value)
    return sessions


def check(job: Job, session: SparkSession, data_dir: str) -> str:
    result_df = job(session, data_dir)
    assert_matches_sql(result_df, job, data_dir)
    return get_physical_plan(result_df)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_and_avoids_unscalable_operators(spark, cases, job):
    futures = []
    with written_plans() as plans, concurrently(spark) as submit:
        for data_dir, session in cases.items():
            futures.append(submit(check, job, session, data_dir))
            if job.__name__ in SERIAL_JOBS:
                futures[-1].result()
    all_plans = "".join([*plans, *(future.result() for future in futures)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in all_plans]
