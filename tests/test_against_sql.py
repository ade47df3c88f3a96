"""Check that every query with reference SQL returns the same result as that SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from citeloom.analytics.collaborators import coauthor_top200
from citeloom.cli import named_queries
from tests.support import PREFIX, assert_matches_sql, sample_folder, write_folder


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


# These queries convert and refresh all 33 tables. The update tests cover their large-data plans on a few tables.
END_TO_END_QUERIES = ("publish_plain_tables", "update_after_conversion")
SQL_PARITY_CASES = [
    pytest.param(query, id=name)
    for name, query in named_queries().items()
    if get_reference_sql(query) and name not in END_TO_END_QUERIES
]


@pytest.mark.parametrize("query", SQL_PARITY_CASES)
def test_matches_sql_on_sample_data(spark, query):
    folder = sample_folder("sf0.01")
    assert_matches_sql(query(spark, folder), get_reference_sql(query), folder)


@pytest.mark.parametrize("query", SQL_PARITY_CASES)
def test_large_data_plans_match_sql_on_edge_cases(
    spark, as_if_large, odd_folder, query
):
    assert_matches_sql(query(spark, odd_folder), get_reference_sql(query), odd_folder)


@pytest.mark.parametrize("query", SQL_PARITY_CASES)
def test_matches_sql_on_empty_tables(spark, empty_folder, query):
    assert_matches_sql(
        query(spark, empty_folder), get_reference_sql(query), empty_folder
    )


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_end_to_end_queries_match_sql_on_edge_cases(spark, odd_folder, name):
    query = named_queries()[name]
    assert_matches_sql(query(spark, odd_folder), get_reference_sql(query), odd_folder)


@pytest.mark.parametrize("top", [1, 3])
def test_top_n_coauthors_match_prefix_of_full_ranking(spark, tmp_path, top):
    names = [None, "a", "a", "b", "c", "d", "e", "f", "f", "g"]
    ids = [f"{PREFIX}A{i}" for i in range(len(names))]
    authors_by_work = {
        "large": ids,
        "as large": [*ids[5:], "v", "w", "x", "y", "z"],
        "small": [ids[3], ids[9]],
    }
    folder = write_folder(
        tmp_path,
        authors=[(author, None, name) for author, name in zip(ids, names)],
        works_authorships=[
            (work, None, author)
            for work, authors in authors_by_work.items()
            for author in authors
        ],
        lookup_requests=[(i, "author", author) for i, author in enumerate(ids)],
    )
    top_n_sql = f"FROM ({get_reference_sql(coauthor_top200)}) WHERE position <= {top}"
    assert_matches_sql(coauthor_top200(spark, folder, top), top_n_sql, folder)
