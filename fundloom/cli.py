"""CLI with subcommands for the file-based jobs, plus ``run`` and ``list`` for all other jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fundloom import learning, legacy, plans, streaming
from fundloom.model.extract import EXTRACT_LAYOUT, BASE_LAYOUT
from fundloom.plans.daily_run import ExtractSettings, run_extract
from fundloom.plans.reload import reload_extract_files
from fundloom.plans.side_files import SideFileStage
from fundloom.session import build_session
from fundloom.sinks.tables import write_table
from fundloom.sources.code_table import read_jdbc_code_table
from fundloom.sources.parameters import read_parameter_file
from fundloom.storage import Storage

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, learning, legacy)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so a scheduler can detect the failure and retry."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundloom")
    subparsers = parser.add_subparsers(required=True)

    extract_parser = subparsers.add_parser(
        "extract", help="turn a day's landed XML into its extract file"
    )
    extract_parser.set_defaults(command=_extract)
    extract_parser.add_argument(
        "--params", required=True, help="JSON file with batch_date and src_sys"
    )
    extract_parser.add_argument("--landing", required=True, help="folder of XML files")
    extract_parser.add_argument(
        "--output", required=True, help="folder for the file and its controls"
    )
    extract_parser.add_argument("--name-pattern", default=ExtractSettings.name_pattern)
    extract_parser.add_argument(
        "--all-files", action="store_true", help="take every match, not the first"
    )
    extract_parser.add_argument("--output-name", default=ExtractSettings.output_name)
    extract_parser.add_argument(
        "--corrections", help="Parquet table of hand-made corrections to apply"
    )
    extract_parser.add_argument(
        "--in-parts", action="store_true", help="deliver parts and a manifest"
    )
    extract_parser.add_argument(
        "--no-standing-overrides",
        action="store_true",
        help="deliver every event as it came",
    )
    code_source_group = extract_parser.add_mutually_exclusive_group(required=True)
    code_source_group.add_argument(
        "--code-table", help="Parquet copy of the code table"
    )
    code_source_group.add_argument(
        "--code-database", help="JSON file with url, schema and JDBC properties"
    )

    load_parser = subparsers.add_parser(
        "load", help="stage raw price files and manager lists"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument(
        "folder", help="holds prices/<day>/<file> and managers/<day>/<file>"
    )
    load_parser.add_argument(
        "--output", required=True, help="folder of the staging tables"
    )

    reload_parser = subparsers.add_parser(
        "reload", help="load delivered extract files into a table"
    )
    reload_parser.set_defaults(command=_reload)
    reload_parser.add_argument("folder", help="holds the delivered files")
    reload_parser.add_argument("--output", required=True, help="path of the new table")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=sorted(find_jobs()), metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "--output", help="folder for the result and whatever else the job writes"
    )

    subparsers.add_parser("list", help="name the jobs").set_defaults(command=_list)
    return parser


def _extract(options: argparse.Namespace) -> None:
    spark = build_session("fundloom extract")
    settings = ExtractSettings(
        landing_dir=options.landing,
        output_dir=options.output,
        name_pattern=options.name_pattern,
        all_files=options.all_files,
        output_name=options.output_name,
        layout=BASE_LAYOUT if options.no_standing_overrides else EXTRACT_LAYOUT,
        in_parts=options.in_parts,
    )
    parameters = read_parameter_file(spark, options.params)
    corrections_df = (
        spark.read.parquet(options.corrections) if options.corrections else None
    )
    totals_df = run_extract(
        spark, settings, parameters, _load_code_table(spark, options), corrections_df
    )
    totals_df.show(truncate=False)


def _load_code_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.code_table:
        return spark.read.parquet(options.code_table)
    jdbc_config = json.loads(
        Storage(spark, options.code_database).read_text(options.code_database)
    )
    return read_jdbc_code_table(
        spark, jdbc_config.pop("url"), jdbc_config.pop("schema"), jdbc_config
    )


def _load(options: argparse.Namespace) -> None:
    staging_tables = SideFileStage(build_session("fundloom load"), options.output)
    staging_tables.load(options.folder)
    staging_tables.audit().groupBy("feed", "status").count().show()


def _reload(options: argparse.Namespace) -> None:
    extract_df = reload_extract_files(
        build_session("fundloom reload"), options.folder, options.output
    )
    extract_df.groupBy("batch_date").count().orderBy("batch_date").show()


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if accepts_output_dir else {}
    result_df = job(
        build_session(f"fundloom {options.job}"), options.data_dir, **job_kwargs
    )
    if options.output:
        result_df = write_table(result_df, f"{options.output}/result")
    result_df.show()


def _list(_options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not func.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
