"""Tests comparing every registered query with its SQL or brute-force reference on three datasets."""

import inspect
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from termtally.plans.registry import QUERIES
from tests import brute_force
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_table,
    connect_duckdb,
    recorded_plans,
    arrow_to_sorted_rows,
)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[Callable, str], Future]]:
    """Submit all selected cases to a thread pool, as one small query cannot saturate the cores."""

    def run_query(query, dataset, data_dir):
        session = spark.newSession()
        for key, value in NO_COALESCE_CONF.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        with recorded_plans() as plans:
            result = query(session, data_dir).toArrow()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
        )
        return result

    selected_items = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for _, dataset in cases
    }
    yield {case: pool.submit(run_query, *case, data_dirs[case[1]]) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", list(QUERIES.values()), ids=list(QUERIES))
def test_query(request, query, tables, results):
    result = results[query, tables].result()
    reference_sql = getattr(
        inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None
    )
    with connect_duckdb(request.getfixturevalue(f"{tables}_dir")) as connection:
        if reference_sql:
            assert_same_table(result, connection.sql(reference_sql).to_arrow_table())
        else:
            check_result = getattr(brute_force, query.__name__)
            check_result(
                arrow_to_sorted_rows(result), lambda sql: connection.sql(sql).fetchall()
            )
    assert f"Returns ``{', '.join(result.column_names)}``." in query.__doc__
    assert result.num_rows > 0 or tables == "empty"
