"""Tests that queries with a reference SQL version match it on ordinary, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    session_settings,
    write_tables,
)
from tillbook.catalogue import QUERIES


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        settle_parameters=[("DMIN", None)],
        organisation=[()],
    )


@pytest.fixture(scope="module", params=["ordinary", "messy", "empty"])
def comparisons(request, spark, test_data, messy_dir, empty_dir):
    """Return a comparison future per selected query. Small jobs mostly wait, so run them concurrently."""
    data_dir, settings = {
        "ordinary": (str(test_data / "sf0.001"), {}),
        "messy": (messy_dir, LARGE_SCALE_CONF),
        "empty": (empty_dir, {}),
    }[request.param]
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
