"""Run a job from the command line: `python -m macrofeeds JOB --data-dir DIR [--out-dir DIR]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from macrofeeds.catalog import jobs, get_job_summary
from macrofeeds.session import build_session
from macrofeeds.sources.transports import HttpTransport


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Job parameters available as CLI options. Each job exposes only those in its signature.
CLI_OPTIONS = {
    "data_dir": {"required": True, "help": "the folder of the input tables"},
    "out_dir": {
        "required": True,
        "help": "the folder of the outputs; the same on every run",
    },
    "files_per_batch": {
        "type": int,
        "help": "input files per batch (default: up to 256 GiB)",
    },
    "jobs": {"nargs": "+", "help": "run only these collection jobs"},
    "polled": {
        "action": "store_true",
        "help": "read what was polled into the output folder",
    },
    "headers": {
        "type": _read_json_file,
        "help": "a JSON file of request headers by feed or host",
    },
    "urls": {
        "type": _read_json_file,
        "help": "a JSON file of each CSV file's url, by path or name",
    },
    "pattern": {"help": "a glob for the names of the folder's files (default: all)"},
    "folder": {"help": "read this folder of files instead of the table"},
    "charset": {"help": "the encoding of the folder's files"},
    "selectors": {"nargs": "+", "help": "selectors such as a.download"},
    "paths": {"nargs": "+", "help": "paths such as /html/body/div[1]"},
    "queue": {
        "help": "fetch the queue that this job has stored, such as archive_repair"
    },
    "archive": {"help": "the job whose archive is meant, such as treasury_archive"},
    "day": {"help": "the day to poll for, as yyyy-mm-dd"},
}
ONLINE_OPTION = {
    "action": "store_const",
    "const": HttpTransport(),
    "help": "send real requests",
}


def build_argument_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in the catalog."""
    parser = argparse.ArgumentParser(prog="macrofeeds", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((available or jobs()).items()):
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in CLI_OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **CLI_OPTIONS[parameter]
                )
            elif parameter == "transport":
                subparser.add_argument("--online", dest=parameter, **ONLINE_OPTION)
        subparser.add_argument(
            "--result", help="write the result as Parquet to this new folder"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_argument_parser(available).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result", None)
    result = job(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
