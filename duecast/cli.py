"""Run one job from the command line: `python -m duecast JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from duecast.catalog import JOBS
from duecast.session import get_session
from duecast.settings import FULL_SEARCH, QUICK_SEARCH, SHORT_SEARCH, Settings

SEARCHES = {"quick": QUICK_SEARCH, "short": SHORT_SEARCH, "full": FULL_SEARCH}

SETTINGS_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the run date, YYYY-MM-DD",
    },
    "training_months": {"type": int, "help": "how many label months to learn from"},
    "lookback_months": {
        "type": int,
        "help": "how many months of snapshots count as history",
    },
    "utc_offset_hours": {"type": int, "help": "the lender's fixed offset from UTC"},
    "sample_size": {"type": int, "help": "fit each model on at most this many rows"},
    "drop_columns": {"nargs": "+", "help": "features to keep away from the models"},
    "split_seed": {"type": int, "help": "the seed of samples, holdouts and folds"},
    "poll_seconds": {
        "type": int,
        "help": "keep a stream running, looking for files this often",
    },
    "search": {
        "choices": SEARCHES,
        "help": "how thoroughly to search for tree settings",
    },
}

# Each option is added only to jobs that have a parameter of the same name.
JOB_OPTIONS = {
    "out_dir": {"required": True, "help": "the folder that holds what the job stores"},
    "start_date": {"type": date.fromisoformat, "help": "the first day of the window"},
    "end_date": {"type": date.fromisoformat, "help": "the day after the window"},
    "month": {"type": date.fromisoformat, "help": "the label month, as its first day"},
    "months": {"type": int, "help": "how many months to look ahead"},
    "folds": {"type": int, "help": "the number of folds"},
    "segments": {"nargs": "+", "help": "train these segments only"},
    "loanid": {"help": "look at this loan only"},
    "strict": {
        "action": "store_true",
        "help": "fail on a category that training never saw",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duecast", description="Forecast missed installments."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        parameters = inspect.signature(job).parameters
        options = {key: spec for key, spec in JOB_OPTIONS.items() if key in parameters}
        if "settings" in parameters:
            options |= SETTINGS_OPTIONS
        for key, spec in options.items():
            subparser.add_argument(f"--{key.replace('_', '-')}", **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_kwargs = {key: args[key] for key in JOB_OPTIONS if key in args}
    settings_kwargs = {key: args[key] for key in SETTINGS_OPTIONS if key in args}
    if settings_kwargs:
        job_kwargs["settings"] = Settings(
            **settings_kwargs | {"search": SEARCHES.get(settings_kwargs.get("search"))}
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    result = JOBS[args["job"]](get_session(), args["data_dir"], **job_kwargs)
    if "result" in args:
        result.write.parquet(args["result"])
    else:
        result.show(50, truncate=40)
