"""Run the jobs from a shell or a scheduler. A job that fails ends with a non-zero exit status."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from threadpulse import commands
from threadpulse.commands import Run
from threadpulse.queries.catalog import get_all_queries
from threadpulse.session import build_session
from threadpulse.settings import Settings
from threadpulse.sources.data_folder import SETTINGS_FILE, DataFolder
from threadpulse.sources.raw_files import LOADABLE_TABLES


def build_parser() -> argparse.ArgumentParser:
    """The commands and their arguments."""
    parser = argparse.ArgumentParser(prog="threadpulse", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Run], None]) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        options = choices.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action, command=name)
        options.add_argument("--data", required=True, help="folder of the input tables")
        return options

    def job(action: Callable[[Run], None]) -> argparse.ArgumentParser:
        options = command(action)
        options.add_argument(
            "--output", required=True, help="folder that the job writes to"
        )
        overrides = options.add_argument_group(f"overrides of <data>/{SETTINGS_FILE}")
        for setting in fields(Settings):
            flag = "--" + setting.name.replace("_", "-")
            overrides.add_argument(
                flag, type=setting.type, help=f"default: {setting.default}"
            )
        return options

    def by_day(
        options: argparse.ArgumentParser, required: bool = False
    ) -> argparse.ArgumentParser:
        hint = "run dates as yyyy-mm-dd" + (
            "" if required else "; default: all of the input"
        )
        options.add_argument(
            "--date", type=date.fromisoformat, nargs="+", required=required, help=hint
        )
        return options

    load = command(commands.load)
    load.add_argument("table", choices=LOADABLE_TABLES)
    load.add_argument("source", nargs="?", help="file, folder or pattern")

    daily = by_day(job(commands.daily))
    daily.add_argument("--rerun", action="store_true", help="do finished stages again")
    by_day(job(commands.harvest))
    by_day(job(commands.report), required=True)
    by_day(job(commands.insight))
    job(commands.latest)
    job(commands.backfill)
    by_day(job(commands.report_table))
    job(commands.import_reports)
    by_day(job(commands.rescore))
    by_day(job(commands.publish))
    adopt = job(commands.adopt)
    adopt.add_argument(
        "--lexicon", required=True, help="file or folder of lines 'word,label'"
    )
    adopt.add_argument(
        "--extend", action="store_true", help="add to the data folder's dictionary"
    )
    by_day(job(commands.register))
    by_day(job(commands.sketch))

    job(commands.learn)
    predict = by_day(job(commands.predict))
    predict.add_argument(
        "--model", required=True, help="the model folder that 'learn' wrote"
    )

    stream = job(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--every", help='such as "5 minutes"; default: stop once caught up'
    )

    query = command(commands.query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def apply_cli_overrides(settings: Settings, args: argparse.Namespace) -> Settings:
    """The ``settings``, but for those that are given as options."""
    options = {
        setting.name: getattr(args, setting.name, None) for setting in fields(Settings)
    }
    given = {name: value for name, value in options.items() if value is not None}
    return replace(settings, **given)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("threadpulse").setLevel(logging.INFO)

    data = DataFolder(build_session(f"threadpulse {args.command}"), args.data)
    try:
        settings = apply_cli_overrides(data.settings, args)
    except (TypeError, ValueError) as error:
        parser.error(f"wrong settings: {error}")
    args.action(Run(data, settings, args))
