"""Run the incident lakehouse, or one of its ready-made queries, from the command line."""

import argparse
import logging
from collections.abc import Sequence

from deskhouse.config import LakehouseConfig
from deskhouse.plans.lakehouse import ALL_TASKS, CORE_TASKS, Lakehouse
from deskhouse.queries import QUERIES
from deskhouse.session import build_session
from deskhouse.storage.catalog import SESSION_CATALOG

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskhouse").setLevel(logging.INFO)
    args.command(args)


def _create_lakehouse(args: argparse.Namespace) -> Lakehouse:
    config = (
        LakehouseConfig.from_file(args.config) if args.config else LakehouseConfig()
    )
    spark = build_session()
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    if is_in_memory_catalog and config.storage.catalog == SESSION_CATALOG:
        log.warning(
            "the catalog is in memory: tables and stable keys of earlier runs are unknown"
        )
    return Lakehouse(spark, config)


def _run_pipeline(args: argparse.Namespace) -> None:
    lakehouse = _create_lakehouse(args)
    report = lakehouse.run(tasks=args.tasks, reset_bronze=args.reset_bronze)
    lakehouse.inventory().show(truncate=False)
    report.raise_for_failure()


def _list_superseded_folders(args: argparse.Namespace) -> None:
    for folder in _create_lakehouse(args).superseded_folders():
        print(folder)


def _run_query(args: argparse.Namespace) -> None:
    result = QUERIES[args.name](build_session(), args.archive)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(name.ljust(width), query.__doc__.splitlines()[0])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deskhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", help="a TOML file with the settings of the environment"
    )

    run = subparsers.add_parser(
        "run", parents=[config_parser], help="take uploads through the layers"
    )
    task_group = run.add_mutually_exclusive_group()
    task_group.add_argument(
        "--tasks", nargs="+", choices=ALL_TASKS, help="default: setup to gold"
    )
    task_group.add_argument(
        "--all-tasks", dest="tasks", action="store_const", const=ALL_TASKS
    )
    run.add_argument(
        "--reset-bronze", action="store_true", help="ingest all landed files anew"
    )
    run.set_defaults(command=_run_pipeline, tasks=CORE_TASKS)

    superseded = subparsers.add_parser(
        "superseded",
        parents=[config_parser],
        help="list the folders of replaced tables",
    )
    superseded.set_defaults(command=_list_superseded_folders)

    query = subparsers.add_parser(
        "query", help="run one query on an archive of past deliveries"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("archive", help="the folder with the archive's Parquet tables")
    query.add_argument(
        "--output", help="a new folder for the whole result; default: show a sample"
    )
    query.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="describe the queries").set_defaults(
        command=_list_queries
    )
    return parser
