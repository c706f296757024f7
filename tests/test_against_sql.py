"""Verify that each query with a reference SQL statement returns exactly the same results."""

import re

import pytest

from duebook.catalog import QUERIES
from duebook.plain_sql import has_statement, load_statement
from tests.builders import write_tables
from tests.compare import assert_matches_sql
from tests.messy_tables import generate_messy_tables
from tests.plans import get_physical_plan

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_statement(name)]
)


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_matches_sql_on_sample_tables(spark, sample, name):
    result_df = QUERIES[name](spark, sample)
    assert assert_matches_sql(result_df, sample, load_statement(name)) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


def test_matches_sql_on_messy_tables(spark, messy, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, messy), messy, load_statement(name)) > 0
    )


def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(QUERIES[name](spark, empty), empty, load_statement(name))
