"""Tag marketing campaigns with products, publish them and measure engagement."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException

from promolens.commands import COMMANDS
from promolens.errors import PromolensError
from promolens.queries.catalog import get_named_queries
from promolens.session import build_session
from promolens.settings import DEFAULT_SETTINGS, Settings


def _settings_file(path: str) -> Settings:
    try:
        return Settings(**_json_file(path))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _json_file(path: str) -> dict:
    try:
        return dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _path(help_text: str) -> dict:
    return {"metavar": "PATH", "help": help_text}


def _date_option(help_text: str) -> dict:
    return {"metavar": "YYYY-MM-DD", "type": date.fromisoformat, "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


_OPTIONS = {
    "report": _path(
        "the campaign report: a CSV file, a folder of them, or Parquet lines"
    ),
    "reports": _path(
        "CSV exports in one folder per run date, or a Parquet table of them"
    ),
    "creatives": _path(
        "e-mail texts as <market>/<campaign key>.txt, or a Parquet table"
    ),
    "name_rules": _path("the sheet of product codes, CSV or Parquet"),
    "text_rules": _path("the sheet of regular expressions, CSV or Parquet"),
    "new_name_rules": _path("the name rule sheet that takes the place of --name-rules"),
    "new_text_rules": _path("the text rule sheet that takes the place of --text-rules"),
    "review_sheet": _path("an edited review sheet, CSV or Parquet"),
    "interactions": _path("the interaction log, Parquet"),
    "exports": _path("the folder that holds one export per reporting date"),
    "warehouse": _path("the store with the detail, hub, bridge and performance tables"),
    "store": _path("the folder of a store"),
    "detail": _path("an existing wide campaign table"),
    "hub": _path("an existing narrow campaign table"),
    "bridge": _path("an existing campaign-to-product table"),
    "performance": _path("an existing table of engagement figures"),
    "data": _path("a folder with the input tables as <table>.parquet"),
    "output": _path(
        "a new folder for the whole result; without it, the first rows are shown"
    ),
    "reporting_date": _date_option("the day that the report was pulled for"),
    "last_run": _date_option("the previous reporting date"),
    "snapshot_date": _date_option(
        "the date of the hub snapshot (default: the reporting date)"
    ),
    "as_of": _date_option("the end of the window in which figures are recomputed"),
    "cutoff": _date_option("learn only from what came before this day"),
    "since": _date_option("the earlier date"),
    "until": _date_option("the last date"),
    "replace_snapshot": _flag_option(
        "confirm that an existing snapshot of the same date is replaced"
    ),
    "incremental": _flag_option(
        "recompute only campaigns with events loaded since the last such run"
    ),
    "delete_cr": _flag_option(
        "delete carriage returns instead of turning them into line feeds"
    ),
    "preview": _flag_option("only show what the new rule sheets would change"),
    "discard_later_changes": _flag_option(
        "confirm that changes made after publishing are undone too"
    ),
    "statement": {"metavar": "SQL", "help": "a query in Spark SQL"},
    "columns": {
        **_path(
            'a JSON object that renames columns, as {"hub": {"Key": "campaign_key"}}'
        ),
        "type": _json_file,
    },
    "steps": {
        "nargs": "+",
        "type": int,
        "metavar": "N",
        "help": "in this order: 1 detail, 2 bridge, 3 hub, 4 snapshot, 5 engagement",
    },
    "table": {"help": "a table that the status command lists"},
    "label": {
        "help": "a new label starts afresh instead of resuming a run that stopped"
    },
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": ["events", "kpis", "rolling", "clicks", "bounces"]},
    "every": {"metavar": "INTERVAL", "help": "keep running, such as every '5 minutes'"},
    "settings": {
        **_path("a JSON object that overrides fields of promolens.settings.Settings"),
        "type": _settings_file,
        "required": False,
        "default": DEFAULT_SETTINGS,
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="promolens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                is_required = parameter.default is parameter.empty
                base_kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **base_kwargs | _OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.pop("command")(build_session(), **options)
    except (PromolensError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"promolens: {error}", file=sys.stderr)
        return 1
    return 0
