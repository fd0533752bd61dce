"""Command line: convert one fixed-width dataset with one layout file.

    spark-submit -m fixedcut.cli --metadata LAYOUT --rawdata LINES \
        [--outputPath DIR] --outputName NAME

Values are trimmed and the last repeat of an option wins. With no arguments
the usage is printed and the program ends normally. An unknown option, a
missing required one or a blank output name fails before anything is read or
written. Valid records go to ``DIR/NAME``, rejects to ``DIR/NAME_err``; both
are replaced.
"""

from __future__ import annotations

import os
import sys

USAGE = (
    "usage: fixedcut --metadata <layout file> --rawdata <fixed-width files> "
    "[--outputPath <folder>] --outputName <name>"
)

OPTIONS = {"--metadata": "metadata", "--rawdata": "rawdata", "--outputPath": "outputPath", "--outputName": "outputName"}
REQUIRED = ("metadata", "rawdata", "outputName")


class UsageError(ValueError):
    """Arguments that do not form a valid command."""


def parse_args(argv: list[str], cwd: str | None = None) -> dict[str, str]:
    """The four options from ``argv``; the output path defaults to
    ``target/output`` under ``cwd``."""
    opts: dict[str, str] = {}
    i = 0
    while i < len(argv):
        flag = argv[i]
        if flag not in OPTIONS:
            raise UsageError(f"unknown option {flag!r}")
        if i + 1 >= len(argv):
            raise UsageError(f"option {flag} needs a value")
        opts[OPTIONS[flag]] = argv[i + 1].strip()
        i += 2
    for name in REQUIRED:
        if not opts.get(name):
            raise UsageError(f"--{name} is required and may not be blank")
    opts.setdefault("outputPath", os.path.join(cwd or os.getcwd(), "target", "output"))
    if not opts["outputPath"]:
        raise UsageError("--outputPath may not be blank")
    return opts


def run(spark, argv: list[str], cwd: str | None = None):
    """Parse ``argv`` and run the conversion on ``spark``; returns the
    conversion result. Raises on any failure."""
    from fixedcut.plans.convert import convert_to_csv

    opts = parse_args(argv, cwd)
    return convert_to_csv(spark, opts["metadata"], opts["rawdata"], opts["outputPath"], opts["outputName"])


def main(argv: list[str] | None = None, spark=None) -> int:
    """Program entry: 0 on success or with no arguments, 1 on a usage
    error, 2 when the conversion fails."""
    argv = sys.argv[1:] if argv is None else argv
    if not argv:
        print(USAGE)
        return 0
    try:
        parse_args(argv)
    except UsageError as exc:
        print(f"error: {exc}\n{USAGE}", file=sys.stderr)
        return 1
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("fixedcut").getOrCreate()
    try:
        result = run(spark, argv)
    except Exception as exc:
        print(f"conversion failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 2
    result.release()
    print(f"valid records: {result.valid_path}\nrejects: {result.rejected_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
