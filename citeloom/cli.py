"""Command-line interface: ``python -m citeloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom import settings
from citeloom.analytics import (
    audits,
    citations,
    coauthorship,
    collaborators,
    derived,
    disruption,
    impact,
    institutions,
    learning,
    lookups,
    publications,
    publishers,
    subjects,
)
from citeloom.model import ENTITIES, tables_of
from citeloom.model.tables import SECONDARY_COPIES
from citeloom.operators.versions import FIRST, LATEST
from citeloom.plans.archive import archive_mirror
from citeloom.plans.convert import convert
from citeloom.plans.identifiers import IDENTIFIER_INDEX_TABLE, write_identifier_index
from citeloom.plans.layout import (
    ValidationError,
    sort_and_promote,
    sort_folder,
    write_secondary_copy,
)
from citeloom.plans.merge import apply_delta, upsert
from citeloom.plans.refresh import refresh
from citeloom.runs import conversion, sorting, updates
from citeloom.session import build_session
from citeloom.sources.corpus import Corpus
from citeloom.sources.mirror import Mirror
from citeloom.sources.records import LINE_SCHEMA
from citeloom.sources.scratch import clear_scratch
from citeloom.sources.warehouse import ConcurrentWriteError, Warehouse, write_parquet
from citeloom.streaming import monitors, tables
from citeloom.streaming.inbox import read_inbox, stream_mirror_to_inbox

_QUERY_MODULES = (
    collaborators,
    citations,
    lookups,
    publications,
    subjects,
    impact,
    institutions,
    coauthorship,
    publishers,
    learning,
    derived,
    disruption,
    audits,
    conversion,
    sorting,
    updates,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions, whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    convert(
        spark,
        args.snapshot,
        args.warehouse,
        tables=(args.tables or tables_of(*args.entities))
        + (["works_funders"] if args.funders else []),
        keep=args.keep,
        files_per_entity=args.files_per_entity,
        strict=args.strict,
        recent_only=args.recent_only,
        since=args.since,
        pinned=args.pinned,
        workers=args.workers,
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive_mirror(Mirror(spark, args.snapshot), Warehouse(spark, args.warehouse))


def _sort(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "only": args.only,
        "row_group_rows": args.row_group_rows,
        "pinned": args.pinned,
    }
    for table, status in sort_folder(
        spark, args.warehouse, args.into, **options
    ).items():
        print(table, status)


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    sort_and_promote(
        Warehouse(spark, args.warehouse),
        args.table,
        args.trial_folder,
        args.row_group_rows,
    )


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name == IDENTIFIER_INDEX_TABLE:
        write_identifier_index(spark, args.warehouse)
    else:
        write_secondary_copy(spark, args.warehouse, args.name)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    changes = refresh(
        Mirror(spark, args.snapshot),
        Warehouse(spark, args.warehouse),
        strict=args.strict,
    )
    changes.groupBy("entity", "change").count().orderBy("entity", "change").show(
        3 * len(ENTITIES)
    )


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    apply_delta(Warehouse(spark, args.delta), Warehouse(spark, args.warehouse))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = spark.read.schema(LINE_SCHEMA).parquet(args.lines)
    merged = upsert(
        Warehouse(spark, args.warehouse),
        lines,
        args.entity,
        tidy=args.tidy,
        strict=args.strict,
    )
    print(f"merged {merged.count()} {args.entity}")


def _alert_on_requested_works(
    lines: DataFrame, output: str, every: str | None
) -> StreamingQuery:
    corpus = Corpus(lines.sparkSession, output)
    watched_ids = corpus.requested_ids("work")
    known_citations = corpus.table("works_referenced_works")
    return monitors.alert_on_citations(
        lines, watched_ids, known_citations, output, every
    )


_STREAMS = {
    "works": tables.append_works,
    "authors": tables.upsert_authors,
    "alerts": _alert_on_requested_works,
    "open-access": monitors.count_open_access,
    "daily": monitors.count_daily_updates,
}


def _unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_mirror_to_inbox(
        Mirror(spark, args.snapshot), args.inbox, args.every
    ).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    _STREAMS[args.name](
        read_inbox(spark, args.inbox), args.warehouse, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    _, _, *parameters = inspect.signature(query).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in parameters}
    options = {}
    for name, value in args.options:
        if name not in types:
            raise ValueError(
                f"{args.name} has no parameter {name!r}; it takes {', '.join(types) or 'none'}"
            )
        options[name] = value if types[name].startswith("str") else json.loads(value)
    _save_or_show(query(spark, args.warehouse, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    Corpus(spark, args.warehouse).register_views()
    _save_or_show(spark.sql(args.statement), args)


def _tables(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    if args.superseded:
        print(*warehouse.superseded_paths(), sep="\n")
    else:
        for table in warehouse.tables:
            notes = (
                ["(with replaced rows until sorted)"]
                if warehouse.has_replaced_rows(table)
                else []
            )
            print(table, *warehouse.paths(table), *notes)


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        write_parquet(result, args.save)
    else:
        result.show(args.show, truncate=80)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Build, maintain and query a scholarly catalog."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(
        name: str, handler: Callable, summary: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    convert_cmd = add_cmd(
        "convert", _convert, "flatten a snapshot into tables", "snapshot", "warehouse"
    )
    convert_cmd.add_argument(
        "--entities", nargs="+", choices=ENTITIES, default=ENTITIES
    )
    convert_cmd.add_argument("--tables", nargs="+", help="only these tables")
    convert_cmd.add_argument(
        "--funders", action="store_true", help="also write works_funders"
    )
    convert_cmd.add_argument(
        "--keep",
        choices=(FIRST, LATEST),
        default=FIRST,
        help="which record of an id wins",
    )
    convert_cmd.add_argument(
        "--files-per-entity",
        type=int,
        default=0,
        help="a trial on the first files; 0 is all",
    )
    convert_cmd.add_argument(
        "--recent-only",
        action="store_true",
        help="write a delta of new and rewritten files",
    )
    convert_cmd.add_argument(
        "--since", metavar="FOLDER", help="start the first delta after this conversion"
    )
    convert_cmd.add_argument(
        "--workers", type=int, default=8, help="entities converted at a time"
    )
    add_cmd(
        "archive",
        _archive,
        "store the snapshot's raw lines for audits and replays",
        "snapshot",
        "warehouse",
    )

    sort_cmd = add_cmd("sort", _sort, "sort tables by their lookup keys", "warehouse")
    sort_cmd.add_argument("--into", help="another folder, instead of sorting in place")
    sort_cmd.add_argument("--only", metavar="TABLE")
    promote_cmd = add_cmd(
        "promote",
        _promote,
        "sort on trial, validate, replace",
        "warehouse",
        "table",
        "trial_folder",
    )
    for subparser in (sort_cmd, promote_cmd):
        subparser.add_argument("--row-group-rows", type=int)
    for subparser in (convert_cmd, sort_cmd):
        subparser.add_argument(
            "--pinned",
            action="store_true",
            help="keep each table at <table>.parquet from now on",
        )
    copy_cmd = add_cmd(
        "copy", _copy, "store a table a second time in another order", "warehouse"
    )
    copy_cmd.add_argument("name", choices=[*SECONDARY_COPIES, IDENTIFIER_INDEX_TABLE])

    refresh_cmd = add_cmd(
        "refresh", _refresh, "follow a sync of the snapshot", "snapshot", "warehouse"
    )
    add_cmd(
        "apply",
        _apply,
        "merge the delta of a recent-only conversion",
        "delta",
        "warehouse",
    )
    upsert_cmd = add_cmd(
        "upsert", _upsert, "merge a Parquet table of newer lines", "lines", "warehouse"
    )
    upsert_cmd.add_argument("entity", choices=ENTITIES)
    upsert_cmd.add_argument(
        "--tidy", action="store_true", help="also drop repeated ids and sort again"
    )
    for subparser in (convert_cmd, refresh_cmd, upsert_cmd):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a line that is no JSON object",
        )

    unpack_cmd = add_cmd(
        "unpack",
        _unpack,
        "deliver the lines of new snapshot files to an inbox",
        "snapshot",
        "inbox",
    )
    stream_cmd = add_cmd(
        "stream",
        _stream,
        "follow lines that arrive as Parquet files",
        "inbox",
        "warehouse",
    )
    stream_cmd.add_argument("name", choices=_STREAMS)
    for subparser in (unpack_cmd, stream_cmd):
        subparser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
        )

    query_cmd = add_cmd("query", _query, "run a named query", "warehouse")
    query_cmd.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "options", nargs="*", type=_parse_key_value, metavar="NAME=VALUE"
    )
    for subparser in (stream_cmd, query_cmd):
        subparser.add_argument(
            "--requests",
            metavar="CSV",
            help="the ids to ask about: request_id,kind,wanted",
        )
    sql_cmd = add_cmd(
        "sql", _sql, "run Spark SQL on the tables", "warehouse", "statement"
    )
    for subparser in (query_cmd, sql_cmd):
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to a new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=200,
            help="otherwise, the number of rows to print",
        )

    tables_cmd = add_cmd(
        "tables", _tables, "list the tables and where they are", "warehouse"
    )
    tables_cmd.add_argument(
        "--superseded",
        action="store_true",
        help="list the data that is no longer used instead",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("citeloom").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    if requests_path := getattr(args, "requests", None):
        spark.conf.set(settings.REQUESTS_FILE.key, requests_path)
    try:
        args.run(spark, args)
    except (
        ValueError,
        FileNotFoundError,
        ValidationError,
        ConcurrentWriteError,
    ) as error:
        raise SystemExit(f"citeloom: {error}") from error
    finally:
        clear_scratch(spark)
