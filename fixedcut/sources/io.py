"""Readers and writers: fixed-width text, delimited text, CSV output, tables.

All of them are thin, explicit uses of Spark's own data sources; the options
that decide how text is split, quoted and escaped are spelled out here so the
job's output format is fixed in one place.
"""

from __future__ import annotations

import csv
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Save modes the CSV writer accepts, with Spark's names for them.
WRITE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "errorifexists",
    "errorifexists": "errorifexists",
}


class ReadError(RuntimeError):
    """Input that cannot be read."""


class WriteError(RuntimeError):
    """Output that cannot be written."""


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line in a single column ``data``.

    Lines split at LF, CRLF or CR and keep blank lines. Invalid UTF-8 is
    replaced by U+FFFD so that character positions stay right for the
    fixed-width slicing that follows.
    """
    try:
        df = spark.read.text(path)
        df.schema  # resolves the path now, so a bad path fails here
    except Exception as exc:
        raise ReadError(f"cannot read records from {path}: {exc}") from exc
    return df.select(F.make_valid_utf8("value").alias("data"))


def read_delimited(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    header: bool = True,
    delimiter: str = "|",
    schema=None,
    escape: str = "\\",
    line_end: str | None = None,
) -> DataFrame:
    """Delimited text files as string columns (or ``schema`` when given).

    With ``multi_line`` a quoted value may hold line ends; each file is then
    parsed as a whole and its header skipped. Such a file may end its lines in
    LF, CRLF or a mix of both, and must fit one value (2 GB). If all lines are
    known to end alike, ``line_end`` says how, and files may have any size.
    """
    options = {"sep": delimiter, "quote": '"', "escape": escape, "mode": "PERMISSIVE"}
    try:
        if multi_line and line_end is None:
            return _read_mixed_lines(spark, path, header, schema, options)
        reader = spark.read.options(header=str(header).lower(), multiLine=str(multi_line).lower(), **options)
        if line_end is not None:
            reader = reader.option("lineSep", line_end)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.csv(path)
        df.schema
    except Exception as exc:
        raise ReadError(f"cannot read delimited text from {path}: {exc}") from exc
    return df


def _record_pattern(sep: str, escape: str) -> str:
    """A record of delimited text and the line end behind it. A quoted value
    runs up to its closing quote, or to the end of the text when it has none."""
    sep, mark = re.escape(sep), re.escape(escape)
    inner = '[^"]|""' if escape == '"' else rf'[^"{mark}]|{mark}"?+'
    cell = rf'(?:"(?:{inner})*+"?+)?+(?:(?!{sep})[^\r\n]|\r(?!\n))*+'
    return rf"({cell}(?:{sep}{cell})*+)(?:\r?\n|\z)"


def _read_mixed_lines(spark: SparkSession, path: str, header: bool, schema, options: dict) -> DataFrame:
    """Delimited files cut into records by their quotes and line ends, each
    record then read by Spark's CSV parser."""
    pattern = _record_pattern(options["sep"], options["escape"])
    records = F.filter(F.regexp_extract_all("value", F.lit(pattern), F.lit(1)), lambda r: r != F.lit(""))
    files = spark.read.text(path, wholetext=True).select(records.alias("records"))
    if schema is None:
        first = files.where(F.size("records") > 0).select(F.col("records")[0]).first()
        escape = None if options["escape"] == '"' else options["escape"]
        cells = next(csv.reader([first[0]], delimiter=options["sep"], escapechar=escape)) if first else []
        schema = StructType([StructField(c if header and c else f"_c{i}", StringType()) for i, c in enumerate(cells)])
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = files.select(F.posexplode("records").alias("place", "record"))
    if header:
        rows = rows.where("place > 0")
    return rows.select(F.from_csv("record", F.lit(schema.toDDL()), options).alias("row")).select("row.*")


def csv_writer_options(single_column: bool = False) -> dict:
    """The job's CSV format: header, comma, backslash-escaped quotes, times to
    the microsecond.

    Null and empty values both become an empty cell. A one-column table writes
    a null as ``""`` so that its row does not turn into a blank line, which
    readers skip.
    """
    opts = {"header": "true", "sep": ",", "quote": '"', "escape": "\\", "emptyValue": ""}
    opts["timestampFormat"] = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    opts["timestampNTZFormat"] = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    if single_column:
        opts["nullValue"] = '""'
        opts["emptyValue"] = '""'
    return opts


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> str:
    """Write ``df`` as a folder of comma-separated part files with a header.

    ``mode`` is one of overwrite, append, ignore or error. Returns ``path``.
    """
    try:
        spark_mode = WRITE_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown write mode {mode!r}") from None
    opts = csv_writer_options(single_column=len(df.columns) == 1)
    opts.update(options)
    try:
        df.write.mode(spark_mode).options(**opts).csv(path)
    except Exception as exc:
        raise WriteError(f"cannot write CSV to {path}: {exc}") from exc
    return path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's output under the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is shared by the cluster, so
    output written there survives the loss of any executor. Only a local
    session without that setting gets a folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder the whole cluster shares")
        import tempfile

        root = tempfile.mkdtemp(prefix="fixedcut-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/fixedcut/{purpose}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder, sorted."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a written folder finished (Spark leaves ``_SUCCESS`` last)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def move_new_files(spark: SparkSession, source: str, target: str) -> int:
    """Move the data files of ``source`` into ``target`` (created if needed),
    skipping names ``target`` already holds; returns how many moved.

    Part-file names are unique, so a move that stopped half way is finished
    by running it again, without moving any file twice.
    """
    fs, src = _hadoop_path(spark, source)
    _, dst = _hadoop_path(spark, target)
    if not fs.exists(dst):
        fs.mkdirs(dst)
    moved = 0
    for name in list_part_files(spark, source):
        to = dst.suffix("/" + name)
        if not fs.exists(to):
            fs.rename(src.suffix("/" + name), to)
            moved += 1
    return moved
