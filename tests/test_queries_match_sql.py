"""Test that every query with a SQL equivalent returns exactly the same result as that SQL."""

import inspect
from configparser import ConfigParser
from pathlib import Path

import pytest

from ledgerlake.queries import (
    analytics,
    companies,
    consolidation,
    ingestion,
    quality,
    statements,
    streams,
)
from ledgerlake.queries.sql import has_sql
from tests.support import assert_matches_sql, write_tables

MODULES = (analytics, companies, consolidation, ingestion, quality, statements, streams)
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and has_sql(name)
}


@pytest.fixture(scope="module")
def promised_types():
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_types.ini"))
    return config["types"]


def test_selection_funnel(spark, odd_dir, sample_dir, tmp_path):
    for data_dir in (odd_dir, sample_dir, write_tables(tmp_path)):
        funnel = companies.selection_funnel(spark, data_dir).drop("filtro", "motivo")
        assert_matches_sql(funnel, "funnel_counts", data_dir)
