"""Run a job on a directory of input tables."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the modules in :mod:`riskloom.plans`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters become options; dataclass fields become dotted options."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else its head is shown",
        )
        for parameter in _get_job_parameters(job):
            for path, annotation, default in _flatten_settings(
                parameter.name, parameter.annotation, parameter.default
            ):
                subparser.add_argument(
                    f"--{path.replace('_', '-')}",
                    dest=path,
                    **_get_option_kwargs(annotation, default),
                )
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed command line."""
    return {
        param.name: _build_settings(param.name, param.default, vars(args))
        for param in _get_job_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line. ``offered`` holds the available jobs and defaults to the credit jobs."""
    parser = build_parser(offered)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(args)
    except ValueError as exc:
        parser.error(str(exc))
    if job_kwargs.get("output_dir", "") is None:
        parser.error("This job writes tables or models. Say where with --output-dir.")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show(truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, skipping the Spark session and the input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _flatten_settings(
    path: str, annotation: Any, default: Any
) -> Iterator[tuple[str, Any, Any]]:
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            yield from _flatten_settings(
                f"{path}.{field.name}", field.type, getattr(default, field.name)
            )
    else:
        yield path, annotation, default


def _build_settings(path: str, default: Any, values: Mapping[str, Any]) -> Any:
    if not dataclasses.is_dataclass(default):
        return values[path]
    field_names = [field.name for field in dataclasses.fields(default)]
    return type(default)(
        **{
            name: _build_settings(f"{path}.{name}", getattr(default, name), values)
            for name in field_names
        }
    )


def _get_option_kwargs(annotation: Any, default: Any) -> dict[str, Any]:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": default,
            "help": None if default is None else f"default: {default}",
        }
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        kwargs = kwargs | {"nargs": "*"}
        annotation = get_args(annotation)[0]
    return kwargs | {
        "metavar": "VALUE",
        "type": annotation if annotation in (int, float) else str,
    }
