"""Compare each job and report with its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql, run_sql
from tests.specifications import SPECIFICATIONS
from tillhouse.cli import discover_reports
from tillhouse.defaults import AS_OF
from tillhouse.plans.daily import run_daily
from tillhouse.rehearsals.staging import DECEMBER
from tillhouse.sources.deliveries import from_folder
from tillhouse.sources.lakehouse import Lakehouse

CASES = [
    (query, dataset)
    for dataset in ("sample", "messy", "empty")
    for query in SPECIFICATIONS
]
CASES += [
    (report, "lakehouse")
    for report in discover_reports().values()
    if report in SPECIFICATIONS
]


@pytest.fixture(scope="module")
def inputs(spark, sample, messy, empty) -> dict[str, tuple[str, str]]:
    """Map datasets to (query input, SQL input) paths. The lakehouse holds the messy tables with a pending merge."""
    lake = Lakehouse.scratch(spark)
    for cutoff in (DECEMBER, None):
        run_daily(lake, from_folder(spark, messy), AS_OF, cutoff)
    folders = {"sample": sample("0.001"), "messy": messy, "empty": empty}
    return {name: (folder, folder) for name, folder in folders.items()} | {
        "lakehouse": (lake.root, messy)
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, inputs) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since serial runs on such small tables would leave cores idle."""

    def compare(query, dataset: str) -> None:
        input_path, data_dir = inputs[dataset]
        assert_matches_sql(query(spark, input_path), data_dir, SPECIFICATIONS[query])

    selected = [
        test.callspec.params["case"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_result_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("query", SPECIFICATIONS, ids=lambda query: query.__name__)
def test_reference_sql_returns_multiple_rows_on_messy_data(messy, query):
    assert run_sql(messy, SPECIFICATIONS[query]).num_rows > 1
