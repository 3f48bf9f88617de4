"""Test each job's output schema and expected result on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from emberlog.jobs.catalog import get_all_jobs
from tests.support.expected import assert_expected_result, jobs_with_expected_results
from tests.support.sessions import run_selected_cases, skew_handling_session
from tests.support.tables import collect_dicts

COLUMNS_FILE = Path(__file__).parents[1] / "support" / "result_columns.txt"
COLUMNS = dict(line.split(": ") for line in COLUMNS_FILE.read_text().splitlines())
# These jobs read text files or write to a broker, and are tested separately.
CUSTOM_INPUT_JOBS = {"keyed_lines_ingest", "forward_to_kafka"}


@pytest.fixture(scope="module")
def data_dirs(small_dir, rough_dir, empty_dir):
    return {"small": small_dir, "rough": rough_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_job(job, data="empty"):
        session = (
            skew_handling_session(spark) if data == "rough" else spark.newSession()
        )
        result_df = get_all_jobs()[job](session, data_dirs[data])
        return ", ".join(map(" ".join, result_df.dtypes)), collect_dicts(result_df)

    with run_selected_cases(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", jobs_with_expected_results())
@pytest.mark.parametrize("data", ["small", "rough", "empty"])
def test_job_returns_expected_result(request, results, data_dirs, job, data):
    columns, rows = results[request.node.name].result()
    assert columns == COLUMNS[job]
    assert rows or data == "empty", "the data should give the job something to do"
    assert_expected_result(rows, job, data_dirs[data])


@pytest.mark.parametrize(
    "job",
    sorted(
        get_all_jobs().keys() - set(jobs_with_expected_results()) - CUSTOM_INPUT_JOBS
    ),
)
def test_job_without_reference_result_returns_expected_schema(request, results, job):
    assert results[request.node.name].result()[0] == COLUMNS[job]
