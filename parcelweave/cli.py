"""Run a job from the command line. Options are generated from the job's function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from parcelweave.functions.projection import TransverseMercator, register_crs
from parcelweave.operators.model import LinkModel
from parcelweave.plans import (
    blocks,
    build,
    districts,
    evaluation,
    geometry,
    labelling,
    learning,
    linking,
    loading,
    preparing,
    profiling,
    properties,
    scoring,
    tuning,
    updates,
    valuation,
)
from parcelweave.session import build_session
from parcelweave.sources.files import read_text
from parcelweave.streaming import buildings, labels, taxes

_JOB_MODULES = (
    *(
        build,
        loading,
        preparing,
        profiling,
        blocks,
        scoring,
        linking,
        labelling,
        learning,
    ),
    *(tuning, evaluation, properties, valuation, geometry, updates, districts),
    *(buildings, taxes, labels),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def make_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelweave", description=__doc__)
    parser.add_argument(
        "--systems",
        default=argparse.SUPPRESS,
        help="a JSON file that lists further Transverse Mercator systems to choose by SRID",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="a new folder to write the result to, as Parquet"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "model":
        parser.add_argument(
            option, default=argparse.SUPPRESS, help="the JSON file of a link model"
        )
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(option, type=type(default[0]), nargs="+", default=default)
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=f"default: {default}"
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(make_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelweave").setLevel(logging.INFO)
    spark = build_session()
    if "systems" in options:
        for definition in json.loads(read_text(spark, options.pop("systems"))):
            register_crs(TransverseMercator(**definition))
    if "model" in options:
        options["model"] = LinkModel.from_document(
            json.loads(read_text(spark, options["model"]))
        )
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
