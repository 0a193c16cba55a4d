"""Command-line interface. Each job is a subcommand generated from its function's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from functools import partial
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from curbsight.functions.projection import Projection, register_projection
from curbsight.plans import (
    addresses,
    buildings,
    city,
    crawl,
    distress,
    export,
    ingest,
    learning,
    maintenance,
    nearest,
    onboarding,
    reports,
    rework,
    streets,
    viewpoints,
)
from curbsight.session import build_session
from curbsight.sources.prj import projection_from_prj
from curbsight.sources.tables import TableFolder
from curbsight.streaming import answers, arrivals

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    city,
    ingest,
    onboarding,
    addresses,
    buildings,
    streets,
    viewpoints,
    nearest,
    crawl,
    distress,
    maintenance,
    rework,
    export,
    reports,
    learning,
    arrivals,
    answers,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and models in a directory, with the latest location of each."""
    store = TableFolder(spark, data_dir)
    rows = [(name, store.location(name)) for name in store.names()]
    return spark.createDataFrame(rows, "name string, location string")


def show_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the current rows of a table. Use --result to export them as plain Parquet."""
    return TableFolder(spark, data_dir).read(table)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print or save its result."""
    args = vars(_build_parser().parse_args(argv))
    job, master, conf, out_path, num_rows = (
        args.pop(name) for name in ("job", "master", "conf", "result", "rows")
    )
    for srid, crs in args.pop("prj"):
        register_projection(srid, crs)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbsight").setLevel(logging.INFO)

    result_df = job(
        build_session(master, dict(setting.split("=", 1) for setting in conf)), **args
    )
    if out_path:
        result_df.write.parquet(out_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of every job")
    group.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--result",
        metavar="FOLDER",
        help="save the whole result as Parquet in this new folder",
    )
    group.add_argument(
        "--rows", type=int, default=20, help="without --result, how many rows to print"
    )
    group.add_argument(
        "--prj",
        action="append",
        type=_read_prj,
        default=[],
        metavar="CODE=FILE",
        help="a further coordinate system",
    )

    parser = argparse.ArgumentParser(
        "curbsight", description="Find the street points from which homes can be seen."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in {
        **discover_jobs(),
        "list_tables": list_tables,
        "show_table": show_table,
    }.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0].replace("``", ""),
            description=docstring.replace("``", ""),
            epilog="Give lists and settings as JSON, or as @FILE to read the JSON from a file.",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif name == "out_dir":
            parser.add_argument(
                "--out-dir",
                required=True,
                help="where to publish tables; may be data_dir itself",
            )
        else:
            default = (
                "built in"
                if is_dataclass(parameter.default)
                else json.dumps(parameter.default)
            )
            option = f"--{name.replace('_', '-')}"
            parse_value = partial(_read_option, hints[name])
            parser.add_argument(
                option,
                type=parse_value,
                default=argparse.SUPPRESS,
                help=f"default: {default}",
            )


def _read_option(hint: Any, text: str) -> Any:
    if str in _union_members(hint) and not text.startswith(("[", "{", "@")):
        return text
    try:
        return _deserialize(hint, _read_json(text))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_prj(text: str) -> tuple[int, Projection]:
    srid, _, path = text.partition("=")
    try:
        return int(srid), projection_from_prj(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_json(text: str) -> Any:
    return json.loads(Path(text[1:]).read_text() if text.startswith("@") else text)


def _deserialize(hint: Any, value: Any) -> Any:
    """Convert parsed JSON to the config dataclasses and tuples specified by a type hint."""
    if isinstance(value, list):
        return tuple(value)
    for member_type in _union_members(hint) if isinstance(value, dict) else ():
        if is_dataclass(member_type):
            field_types = get_type_hints(member_type)
            return member_type(
                **{
                    name: _deserialize(field_types.get(name), item)
                    for name, item in value.items()
                }
            )
        if get_origin(member_type) is Mapping:
            return {
                name: _deserialize(get_args(member_type)[1], item)
                for name, item in value.items()
            }
    return value


def _union_members(hint: Any) -> tuple[Any, ...]:
    return get_args(hint) if isinstance(hint, UnionType) else (hint,)
