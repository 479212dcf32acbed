"""Check that every job with an exactly specified result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.definitions import has_sql_definition
from tallyhouse.jobs import JOBS
from tests.compare import assert_matches_reference


@pytest.fixture(scope="module")
def data_dirs(small_sample, odd_inputs, empty_inputs):
    return {"sample": small_sample, "odd": odd_inputs, "empty": empty_inputs}


@pytest.fixture(
    scope="module", params=[name for name in JOBS if has_sql_definition(name)]
)
def comparisons(request, spark, data_dirs):
    """Compare one job on all datasets concurrently, since such small runs are latency-bound."""

    def compare(data_dir):
        assert_matches_reference(
            JOBS[request.param](spark, data_dir), request.param, data_dir
        )

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("inputs", ["sample", "odd", "empty"])
def test_job_matches_sql_definition(comparisons, inputs):
    comparisons[inputs].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not has_sql_definition(name)]
)
def test_job_without_sql_definition_returns_no_rows_for_empty_inputs(
    spark, empty_inputs, name
):
    assert JOBS[name](spark, empty_inputs).collect() == []
