"""Command-line interface for running jobs and queries by name, or SQL over the tables and views.

Each command's help and options are generated from its function's docstring and keyword arguments.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rangebook.commands import COMMANDS
from rangebook.operators.writes import OnError, WriteRejected
from rangebook.session import build_session
from rangebook.sources.dumps import InvalidDumpError
from rangebook.streaming.sink import TriggerConfig

_PATH_ARG_HELP = {
    "data_dir": "folder of an export",
    "source": "folder of an export or of a store",
    "store_dir": "folder of a store",
    "dump_dir": "folder of a dump",
    "archive_dir": "folder of the archive, a store of its own",
    "output_dir": "folder of the store to write to; it is created if absent",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if an atomic write or a dump is rejected."""
    options = vars(_build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    save_dir = options.pop("save")
    n_rows = options.pop("rows")
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("interval")
        )
    if "assignments" in options:
        options["assignments"] = dict(options["assignments"])
    try:
        result_df = command(
            SparkSession.getActiveSession() or build_session(), **options
        )
    except WriteRejected as error:
        print(error)
        error.rejected.show(n_rows)
        return 1
    except InvalidDumpError as error:
        print(error)
        return 1
    _write_or_show(result_df, save_dir, n_rows)
    return 0


def _write_or_show(df: DataFrame, save_dir: str | None, n_rows: int) -> None:
    if save_dir:
        df.write.parquet(save_dir)
    else:
        df.show(n_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rangebook", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        if name == "assignments" and default is parameter.empty:
            parser.add_argument(
                "--set", dest=name, required=True, **_infer_option_kwargs({})
            )
        elif name in _PATH_ARG_HELP or default is parameter.empty:
            arg_type = int if parameter.annotation is int else str
            parser.add_argument(name, type=arg_type, help=_PATH_ARG_HELP.get(name))
        elif isinstance(default, TriggerConfig):
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
            parser.add_argument(
                "--interval", help="keep running, and look for files this often"
            )
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=argparse.SUPPRESS, **_infer_option_kwargs(default)
            )


def _infer_option_kwargs(default: object) -> dict:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    match default:
        case bool():
            return {"action": "store_true"}
        case OnError():
            return {
                "choices": [mode.value for mode in OnError],
                "help": f"default: {default}",
            }
        case int() | float() | str():
            return {"type": type(default), "help": f"default: {default}"}
        case date():
            parse = (
                datetime.fromisoformat
                if isinstance(default, datetime)
                else date.fromisoformat
            )
            return {"type": parse, "help": f"default: {default}"}
        case ():
            return {"nargs": "+"}
        case tuple():
            return {
                "type": type(default[0]),
                "nargs": "+",
                "help": f"default: {default}",
            }
        case Mapping():
            return {"nargs": 2, "action": "append", "metavar": ("COLUMN", "EXPRESSION")}
        case _:
            return {}
