"""The command line: every job of ``meterlake.plans`` is a command, and its parameters are options."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from meterlake import plans
from meterlake.functions.energy import Price
from meterlake.models.recurrent import Training
from meterlake.operators.layouts import LAYOUTS, Layout
from meterlake.session import build_session
from meterlake.sources.text_files import CsvOptions


def named_layout(name: str) -> Layout:
    """Look up a built-in layout by name."""
    if name not in LAYOUTS:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(LAYOUTS)}")
    return LAYOUTS[name]


# argparse settings by parameter annotation. Parameters of other types are not exposed and keep their defaults.
OPTION_TYPES = {
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
    Layout: {"type": named_layout},
    CsvOptions: {"type": json.loads, "metavar": "JSON"},
    Price: {"type": lambda text: Price(**json.loads(text)), "metavar": "JSON"},
    Training: {"type": lambda text: Training(**json.loads(text)), "metavar": "JSON"},
}


def jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of some modules, by default of ``meterlake.plans``, that take a session first, by name."""
    modules = modules or [
        import_module(m.name)
        for m in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="meterlake", description="Run a smart-meter job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(*modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing some rows",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in OPTION_TYPES:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    help=(
                        "default: %(default)s"
                        if isinstance(parameter.default, str | int | float | tuple)
                        else None
                    ),
                    **OPTION_TYPES[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(*modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
