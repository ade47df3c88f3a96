"""End-to-end CLI tests on a synthetic snapshot."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest

from citeloom import settings
from citeloom.cli import main
from tests.support import (
    PREFIX,
    to_archive_rows,
    snapshot_path,
    write_folder,
    write_snapshot,
)


def work(work_id, title, author_ids, cited_ids=(), **fields):
    return {
        "id": PREFIX + work_id,
        "title": title,
        "publication_year": 2024,
        "authorships": [
            {"author": {"id": PREFIX + author_id}} for author_id in author_ids
        ],
        "referenced_works": [PREFIX + cited_id for cited_id in cited_ids],
        "primary_location": {"source": {"id": "S1"}},
        "biblio": {"volume": 3, "first_page": "7"},
        **fields,
    }


DUPLICATE_YEAR_COUNTS = [
    {"year": 2020, "works_count": 9},
    {"year": 2020, "works_count": 2},
]
FILES = {
    snapshot_path("works"): [
        work("W1", "One", ["A1", "A2"]),
        work(
            "W2",
            "Two",
            ["A1", "A2", "A3"],
            ["W1"],
            funders=[{"id": "F1", "display_name": "A fund"}],
        ),
    ],
    snapshot_path("authors"): [
        {
            "id": f"{PREFIX}A2",
            "display_name": "Bo",
            "counts_by_year": DUPLICATE_YEAR_COUNTS,
        },
        {"id": f"{PREFIX}A3", "display_name": "Al"},
    ],
    snapshot_path("sources"): [{"id": "S1", "display_name": "A journal"}],
}


@pytest.fixture
def ask(configure, tmp_path):
    """Return a helper that runs a CLI command and returns the selected result columns as sorted tuples."""
    result_ids = count()
    # The commands share one Spark session, so the config set by --requests must be reset after the test.
    configure(settings.REQUESTS_FILE.key, "")

    def run_command(args, *columns):
        output_path = tmp_path / f"result{next(result_ids)}"
        main([*args, "--save", str(output_path)])
        return sorted(
            tuple(row.values())
            for row in pq.read_table(output_path, columns=list(columns)).to_pylist()
        )

    return run_command


def test_convert_sort_query_and_refresh(ask, tmp_path, capsys):
    snapshot_dir = write_snapshot(tmp_path / "snapshot", FILES)
    tables_dir = str(tmp_path / "tables")
    (tmp_path / "requests.csv").write_text(
        "request_id,kind,wanted\n1,work,W1\n2,author,A2\n"
    )
    request_args = ["--requests", str(tmp_path / "requests.csv")]
    main(["convert", snapshot_dir, tables_dir, "--keep", "latest", "--funders"])
    main(["sort", tables_dir, "--only", "works_authorships"])
    main(["promote", tables_dir, "works", str(tmp_path / "trial")])
    main(["copy", tables_dir, "works_authorships_by_author"])

    coauthor_query = (
        ["query", tables_dir, "coauthor_counts", "author_id=A1"],
        "position",
        "collaborator",
        "paper_count",
    )
    assert ask(*coauthor_query) == [(1, "Bo", 2), (2, "Al", 1)]
    assert ask(
        ["query", tables_dir, "citation_report", *request_args], "title", "funders"
    ) == [("Two", None)]
    funders_command = [
        "query",
        tables_dir,
        "citation_report_with_funders",
        'works=["W1"]',
    ]
    assert ask(funders_command, "title", "funders") == [("Two", ["A fund"])]
    assert ask(
        ["query", tables_dir, "citation_hops", "steps=0", *request_args], "hops"
    ) == [(0,), (0,)]
    assert ask(
        ["query", tables_dir, "journal_issues"], "source_name", "volume", "work_count"
    ) == [("A journal", "3", 2)]
    assert ask(
        ["query", tables_dir, "entity_year_series", *request_args],
        "year",
        "works_count",
    ) == [(2020, 2)]
    assert ask(
        ["sql", tables_dir, "SELECT count(*) AS n FROM works_authorships"], "n"
    ) == [(5,)]

    write_snapshot(
        tmp_path / "snapshot",
        {snapshot_path("works", 2): [work("W1", "One", ["A1", "A3"])]},
    )
    main(["refresh", snapshot_dir, tables_dir])
    assert ask(*coauthor_query) == [(1, "Al", 2), (2, "Bo", 1)]
    capsys.readouterr()
    main(["tables", tables_dir, "--superseded"])
    # The refresh superseded the batches written by the works conversion, the sort and the promotion.
    assert capsys.readouterr().out.count("/batch-") == 3


def test_delta_since_full_conversion_is_applied_to_base_tables(
    ask, tmp_path, files_read
):
    snapshot_dir, tables_dir, delta_dir = (
        str(tmp_path / name) for name in ("snapshot", "tables", "delta")
    )
    write_snapshot(tmp_path / "snapshot", FILES)
    main(["convert", snapshot_dir, tables_dir, "--tables", "works"])
    write_snapshot(
        tmp_path / "snapshot",
        {snapshot_path("works", 2): [work("W1", "New", []), work("W3", "Three", [])]},
    )
    files_read.clear()
    main(
        [
            "convert",
            snapshot_dir,
            delta_dir,
            "--recent-only",
            "--since",
            tables_dir,
            "--tables",
            "works",
        ]
    )
    main(["apply", delta_dir, tables_dir])
    assert files_read == [snapshot_path("works", 2)]
    assert ask(["sql", tables_dir, "FROM works"], "title") == [
        ("New",),
        ("Three",),
        ("Two",),
    ]


def test_archive_tracks_last_sync(ask, tmp_path, files_read):
    archive_dir = str(tmp_path / "archive")
    main(["archive", write_snapshot(tmp_path / "snapshot", FILES), archive_dir])
    files_read.clear()
    snapshot_dir = write_snapshot(
        tmp_path / "snapshot", {snapshot_path("sources"): ["", {"id": "S2"}]}
    )
    for _ in range(2):
        main(["archive", snapshot_dir, archive_dir])

    assert files_read == [snapshot_path("sources")]
    assert ask(["query", archive_dir, "sync_file_diff"], "change") == [
        ("rewritten",),
        ("unchanged",),
        ("unchanged",),
    ]
    assert ask(["sql", archive_dir, "FROM catalog_lines"], "line_no", "line") == [
        (1, ""),
        (2, '{"id": "S2"}'),
    ]
    retired_rows = to_archive_rows(
        {snapshot_path("sources"): FILES[snapshot_path("sources")]}
    )
    assert (
        ask(["sql", archive_dir, "FROM retired_lines"], "path", "line_no", "line")
        == retired_rows
    )


def test_stream_and_upsert_snapshot_lines(ask, tmp_path):
    lines_path = f"{write_folder(tmp_path / 'lines', snapshot_lines=to_archive_rows(FILES))}/snapshot_lines.parquet"
    tables_dir = str(tmp_path / "tables")
    main(["stream", f"{lines_path}*", tables_dir, "works"])
    main(["upsert", lines_path, tables_dir, "works", "--tidy"])
    assert ask(["sql", tables_dir, "FROM works"], "title") == [("One",), ("Two",)]


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "no_such_query"])
    assert "coauthor_counts" in capsys.readouterr().err


def test_user_errors_exit_with_one_line_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no parameter 'author'; it takes author_id"):
        main(["query", str(tmp_path), "coauthor_counts", "author=A1"])
    with pytest.raises(SystemExit, match="has no table works"):
        main(["query", str(tmp_path), "abstract_text"])
