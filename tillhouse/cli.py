"""Command-line interface. Run ``python -m tillhouse``, or ``spark-submit`` with ``tillhouse/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from tillhouse.analytics import jobs as analytics
from tillhouse.functions.csv_fields import CsvFormat
from tillhouse.models import jobs as models
from tillhouse.plans import jobs as plans
from tillhouse.plans import refresh, serving
from tillhouse.quality import jobs as quality
from tillhouse.schemas import DIM_ITEM, DIM_USERS, STAR_TABLES
from tillhouse.session import build_session
from tillhouse.sources.feed import read_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import csv_ingest, star_updates
from tillhouse.streaming import jobs as streaming
from tillhouse.streaming.batches import start_foreach_batch


def all_jobs() -> dict[str, Callable]:
    """Return the public ``(spark, data_dir)`` functions in the ``jobs`` modules, keyed by name."""
    return {
        name: job
        for module in (plans, quality, analytics, streaming, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    line_end = "\r\n" if args.crlf else "\n"
    return CsvFormat(
        args.separator,
        args.quote,
        line_end,
        header_lines=args.header_lines,
        time_format=args.time_format,
    )


def _list(_: argparse.Namespace) -> None:
    """List the jobs that `run` can start."""
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a directory of the shop's Parquet tables."""
    job = all_jobs()[args.job]
    warehouse_params = {"out_dir", "star_dir"} & inspect.signature(
        job
    ).parameters.keys()
    if args.warehouse and not warehouse_params:
        raise SystemExit(
            f"{args.job} uses no warehouse; pass --result to keep its rows"
        )
    result = job(
        build_session(),
        args.data_dir,
        **dict.fromkeys(warehouse_params, args.warehouse),
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(args.rows, truncate=40)


def _load_csv(args: argparse.Namespace) -> None:
    """Load the event, item and user CSV directories into staging tables, quality reports, star schema and marts."""
    warehouse = Warehouse(build_session(), args.warehouse, args.run)
    input_dirs = args.events, args.items, args.users
    refresh.load_from_csv(
        warehouse, *input_dirs, _build_csv_format(args), args.merge_spellings
    ).show(truncate=False)


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild the quality reports, star schema and marts from the stored staging tables."""
    warehouse = Warehouse(build_session(), args.warehouse, args.run)
    refresh.load_from_staging(warehouse, args.merge_spellings).show(truncate=False)


def _watch_csv(args: argparse.Namespace) -> None:
    """Watch a directory and append each new event CSV file to the staging table exactly once."""
    warehouse = Warehouse(build_session(), args.warehouse)
    csv_ingest.start_csv_ingest(
        warehouse, args.events, _build_csv_format(args), args.every
    ).awaitTermination()


def _follow(args: argparse.Namespace) -> None:
    """Incrementally load new Parquet files from the event feed directory into an existing star schema."""
    warehouse = Warehouse(build_session(), args.warehouse)
    warehouse.require(*STAR_TABLES)
    process_batch = partial(
        star_updates.extend_star,
        items=warehouse.read(DIM_ITEM),
        users=warehouse.read(DIM_USERS),
    )
    start_foreach_batch(
        read_feed(warehouse.spark, args.feed),
        warehouse,
        "live_star",
        process_batch,
        args.every,
    ).awaitTermination()


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the current staging tables, star schema and marts."""
    warehouse = Warehouse(build_session(), args.warehouse)
    serving.register_views(warehouse)
    warehouse.spark.sql(args.query).show(args.rows, truncate=40)


def _publish(args: argparse.Namespace) -> None:
    """Compact the star schema, rebuild the marts from it and register both as a database in the catalog."""
    serving.publish(Warehouse(build_session(), args.warehouse), args.database)


def _superseded(args: argparse.Namespace) -> None:
    """Print the directories that hold superseded versions of the given tables."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for table in args.tables:
        for directory in warehouse.superseded(table):
            print(directory)


def _build_parser() -> argparse.ArgumentParser:
    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument("--separator", default=CsvFormat.separator)
    csv_options.add_argument("--quote", default=CsvFormat.quote)
    csv_options.add_argument("--header-lines", type=int, default=CsvFormat.header_lines)
    csv_options.add_argument(
        "--crlf", action="store_true", help="lines end as on Windows"
    )
    csv_options.add_argument(
        "--time-format", help='a Spark datetime pattern such as "dd.MM.yyyy HH:mm"'
    )
    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--run",
        help="a name for this load; started again under it, the load keeps what it finished",
    )
    load_options.add_argument(
        "--merge-spellings",
        action="store_true",
        help="ignore case and accents in labels",
    )
    display_options = argparse.ArgumentParser(add_help=False)
    display_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    streaming_options = argparse.ArgumentParser(add_help=False)
    streaming_options.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else stop when caught up',
    )

    parser = argparse.ArgumentParser(
        "tillhouse", description="Load, check and analyse a web shop's event log."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=list(options),
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run, options=[display_options])
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--warehouse",
        help="where the job keeps its tables, or where a sales report finds the facts",
    )
    run_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add_command(
        "load-csv",
        _load_csv,
        "events",
        "items",
        "users",
        "warehouse",
        options=[csv_options, load_options],
    )
    add_command("rebuild", _rebuild, "warehouse", options=[load_options])
    add_command(
        "watch-csv",
        _watch_csv,
        "events",
        "warehouse",
        options=[csv_options, streaming_options],
    )
    add_command("follow", _follow, "feed", "warehouse", options=[streaming_options])
    add_command("sql", _sql, "warehouse", "query", options=[display_options])
    add_command("publish", _publish, "warehouse", "database")
    add_command("superseded", _superseded, "warehouse").add_argument(
        "tables", nargs="+"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
