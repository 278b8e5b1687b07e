"""Command-line interface: ``python -m tallyhouse JOB data_dir=... out_dir=... [key=value ...]``."""

import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.functions.times import business_clock
from tallyhouse.plans import (
    billing,
    catalog,
    extracts,
    legacy_formats,
    monitoring,
    run_log,
    schedule,
    schema_check,
    validation,
)
from tallyhouse.plans.defaults import CHECK_INSTANT, REHEARSAL_DATES
from tallyhouse.session import build_session
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.published import ReplaceTable
from tallyhouse.streaming import jobs as streams

log = logging.getLogger("tallyhouse")

SUCCEEDED, FAILED, MISUSED = 0, 1, 2

_COMMON = ("spark", "data_dir", "out_dir")

type Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    billing,
    run_log,
    monitoring,
    schema_check,
    validation,
    extracts,
    legacy_formats,
    catalog,
    schedule,
    streams,
)

# Converters for argument strings, keyed by the parameter's type annotation.
_CONVERTERS = {
    int: int,
    float: float,
    bool | None: json.loads,
    Mapping: json.loads,
    Sequence: json.loads,
    tuple[str, ...]: lambda text: tuple(filter(None, text.split(","))),
}


def parse_arguments(
    job: Callable, tokens: Sequence[str]
) -> tuple[dict[str, object], str | None]:
    """Parse ``key=value`` tokens into the job's keyword arguments and an optional result directory.

    The directory is returned only for jobs that take no ``out_dir``, as they do not write their own tables.
    """
    signature = inspect.signature(job)
    arguments = {}
    for token in tokens:
        key, separator, raw_value = (part.strip() for part in token.partition("="))
        if not key or not separator:
            raise ValueError(f"arguments have the form key=value, unlike {token!r}")
        annotation = (
            signature.parameters[key].annotation if key in signature.parameters else str
        )
        arguments[key] = _CONVERTERS.get(annotation, str)(raw_value)
    result_dir = (
        None if "out_dir" in signature.parameters else arguments.pop("out_dir", None)
    )
    for name, parameter in signature.parameters.items():
        if name == "as_of":
            arguments.setdefault(name, _format_now_like(parameter.default))
        elif parameter.default in REHEARSAL_DATES and name not in arguments:
            raise ValueError(f"missing a required argument: {name!r}")
    signature.bind(None, **arguments)
    return arguments, result_dir


def _format_now_like(default: str) -> str:
    """Format the current time to match a job's default: an instant, a business-zone timestamp or a date."""
    return (
        "now"
        if default == CHECK_INSTANT
        else business_clock().isoformat()[: len(default)]
    )


def usage(jobs: Jobs, program: str) -> str:
    lines = [
        f"usage: python -m {program} JOB data_dir=FOLDER [out_dir=FOLDER] [key=value ...]",
        "",
    ]
    for name, job in jobs.items():
        parameters = [
            p
            for p in inspect.signature(job).parameters.values()
            if p.name not in _COMMON
        ]
        lines += [
            " ".join([name, *map(_option, parameters)]),
            f"    {inspect.getdoc(job).splitlines()[0]}",
        ]
    return "\n".join(lines)


def _option(parameter: inspect.Parameter) -> str:
    if parameter.kind is parameter.VAR_KEYWORD:
        return "[key=value ...]"
    required = parameter.name != "as_of" and parameter.default in (
        parameter.empty,
        *REHEARSAL_DATES,
    )
    return f"{parameter.name}=" if required else f"[{parameter.name}=]"


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "tallyhouse"
) -> int:
    """Run one job and return the exit status."""
    name, *tokens = (sys.argv[1:] if argv is None else argv) or ["--help"]
    if name not in jobs:
        help_requested = name in ("-h", "--help")
        print(usage(jobs, program), file=sys.stdout if help_requested else sys.stderr)
        return SUCCEEDED if help_requested else MISUSED
    try:
        arguments, result_dir = parse_arguments(jobs[name], tokens)
    except (TypeError, ValueError) as error:
        print(
            f"{name}: {error}\n\n{usage({name: jobs[name]}, program)}", file=sys.stderr
        )
        return MISUSED

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"{program} {name}")
    try:
        result_df = jobs[name](spark, **arguments)
        if result_dir:
            result_df = ReplaceTable(Folder(spark, result_dir) / name).store(result_df)
        result_df.show()
    except Exception:
        log.exception("%s failed", name)
        return FAILED
    log.info("%s succeeded", name)
    return SUCCEEDED
