"""Check each catalog query against its SQL definition on generated, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shiftbook.catalog import QUERIES
from shiftbook.statements import has_statement, statement
from tests.support import assert_matches_sql, on_every_action, get_physical_plan

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def require_scalable(rows):
    plan = get_physical_plan(rows)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if has_statement(name):
        assert_matches_sql(result_df, data_dir, statement(name))
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently, since each is too small to use all cores.

    The physical plan of every intermediate write or collect is checked, as well as the final plan.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with on_every_action(spark, require_scalable):
        yield {
            (name, kind): pool.submit(check, spark, name, folders[kind])
            for name, kind in ((case["name"], case["kind"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("kind", ["generated", "awkward", "empty"])
def test_query_runs_and_matches_sql_definition(outcomes, name, kind):
    outcomes[name, kind].result()
