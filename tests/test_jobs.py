"""The conversion job end to end, its command line and its writer."""

import glob
import os

import pytest

from fixedcut import cli
from fixedcut.operators.records import valid_records
from fixedcut.plans import convert
from fixedcut.plans.layout import LayoutError
from fixedcut.plans.roundtrip import csv_roundtrip
from fixedcut.sources import io

LAYOUT = "Buoy,7,string\nDepth m,8,numeric\nServiced,10,date\nCrew,10,string\n"


def _reading(buoy="", depth="", serviced="", crew=""):
    return f"{buoy:<7}{depth:<8}{serviced:<10}{crew}".rstrip()


# Readings of moored buoys, made up for the test, some of them faulty.
RECORDS = [
    _reading("SØ-22", "-3", "2023-12-31", "Μαρία"),
    _reading("TX-9", "deep", "2024-02-30", "Oz"),
    "",
    _reading("NB-0417", "12.5", "2024-03-09", 'Ada "K"'),
    _reading("TX-9", "8,25", "2024-06-01", "Oz"),
    _reading("QQ-1", "7.", "2024-06-01"),
    _reading("QQ-1", "7.", "2024/06/01", "Ivo"),
]
VALID_CSV = [
    "Buoy,Depth m,Serviced,Crew",
    "SØ-22,-3.0,31/12/2023,Μαρία",
    ",,,",
    'NB-0417,12.5,09/03/2024,"Ada \\"K\\""',
    "QQ-1,7.0,01/06/2024,",
]
ERROR_CSV = [
    "Error",
    '"Error, Depth m  deep not a String Decimal, Serviced 2024-02-30 not an String Date with pattern: yyyy-MM-dd"',
    '"Error, Depth m  8,25 not a String Decimal"',
    '"Error, Serviced 2024/06/01 not an String Date with pattern: yyyy-MM-dd"',
]


def _write(path, text, mode="w"):
    with open(path, mode, encoding="utf-8" if "b" not in mode else None, newline="") as fh:
        fh.write(text)
    return path


def _csv_lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().split("\n")
        out += [ln for ln in lines if ln != ""] if not out else [ln for ln in lines[1:] if ln != ""]
    return out


def test_file_to_file_job(spark, workdir):
    layout = _write(os.path.join(workdir, "layout.csv"), LAYOUT)
    records = _write(os.path.join(workdir, "records.txt"), "\n".join(RECORDS))
    out = os.path.join(workdir, "out")
    result = convert.convert_to_csv(spark, layout, records, out, "buoys")
    assert _csv_lines(os.path.join(out, "buoys")) == VALID_CSV
    assert _csv_lines(os.path.join(out, "buoys_err")) == ERROR_CSV
    assert result.valid.count() + result.rejected.count() == len(RECORDS)


def test_results_are_read_from_the_staged_records(spark, sf01):
    """Reading a result converts nothing again: no frame scans the lines."""
    from fixedcut.plans.layout import find_layout_id
    from fixedcut.sources.feeds import FeedTables
    from fixedcut.sources.io import path_exists, scratch_dir

    tables = FeedTables(spark, sf01)
    layout_id = find_layout_id(tables.layout_files, "card_txn", 1)
    keep = ("file_id", "line_no")
    layout, result = convert.convert_feed_layout(tables, layout_id, scratch_dir(spark, "once"), keep=keep)
    stage = os.path.basename(result.staged_path)
    for frame in (result.typed, result.valid, result.rejected):
        assert frame.inputFiles() and all(f"/{stage}/" in f for f in frame.inputFiles())
    again = convert.apply_layout(convert.lines_declaring(tables.lines, tables.files, [layout_id]), layout, keep=keep)
    assert result.typed.columns == again.columns
    assert result.typed.exceptAll(again).isEmpty() and again.exceptAll(result.typed).isEmpty()
    assert result.valid.columns == [f.name for f in layout.fields]
    assert result.valid.count() == valid_records(again).count()
    result.release()
    assert not path_exists(spark, result.staged_path) and path_exists(spark, result.valid_path)


def test_bom_crlf_and_bad_bytes_keep_alignment(spark, workdir):
    # Made-up records, corrupted on purpose: a byte-order mark, CRLF line
    # ends and a stray Latin-1 byte that is not valid UTF-8.
    path = os.path.join(workdir, "raw.txt")
    with open(path, "wb") as fh:
        fh.write(f"\ufeff{_reading('AB-1', '1.5', '2024-05-06', 'cd')}\r\n".encode())
        fh.write(b"\xe9B-2   2.5     2024-05-07cd\r\n")
    layout = _write(os.path.join(workdir, "layout.csv"), LAYOUT)
    result = convert.convert_to_csv(spark, layout, path, os.path.join(workdir, "out"), "x")
    rows = sorted(tuple(r) for r in result.valid.collect())
    assert rows == [("AB-1", 1.5, "06/05/2024", "cd"), ("\ufffdB-2", 2.5, "07/05/2024", "cd")]


def test_no_rejects_still_writes_error_folder(spark, workdir):
    layout = _write(os.path.join(workdir, "layout.csv"), "A,3,string\n")
    records = _write(os.path.join(workdir, "r.txt"), "abc\n\nxyz")
    out = os.path.join(workdir, "out")
    convert.convert_to_csv(spark, layout, records, out, "t")
    assert _csv_lines(os.path.join(out, "t_err")) == ["Error"]
    assert _csv_lines(os.path.join(out, "t")) == ["A", "abc", '""', "xyz"]
    assert convert.read_back_count(spark, os.path.join(out, "t")) == 3


def test_repeated_names_are_written_with_suffixes(spark, workdir):
    layout = _write(os.path.join(workdir, "layout.csv"), "A,2,string\nA,2,string\na,1,numeric\n")
    records = _write(os.path.join(workdir, "r.txt"), "xxyy1")
    out = os.path.join(workdir, "out")
    result = convert.convert_to_csv(spark, layout, records, out, "d")
    assert result.valid.columns == ["A", "A", "a"]
    assert _csv_lines(os.path.join(out, "d")) == ["A,A_2,a_3", "xx,yy,1.0"]


@pytest.mark.parametrize("body", ["", "A,x,string", "A,1,integer", "Error,1,string", "A,-1,string"])
def test_bad_layout_fails_before_writing(spark, workdir, body):
    layout = _write(os.path.join(workdir, "layout.csv"), body)
    records = _write(os.path.join(workdir, "r.txt"), "abc")
    out = os.path.join(workdir, "out")
    with pytest.raises((LayoutError, ValueError)):
        convert.convert_to_csv(spark, layout, records, out, "t")
    assert not os.path.exists(out)


def test_blank_output_name_is_refused(spark, workdir):
    with pytest.raises(ValueError):
        convert.convert_to_csv(spark, "unused", "unused", workdir, "  ")


def test_write_modes(spark, workdir):
    df = spark.createDataFrame([(1, " a "), (2, None), (3, "")], "k int, v string")
    path = os.path.join(workdir, "w")
    io.write_csv(df, path, "overwrite")
    io.write_csv(df, path, "append")
    back = io.read_delimited(spark, path, header=True, delimiter=",", schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted([(1, "a"), (2, None), (3, None)] * 2)
    io.write_csv(df, path, "ignore")
    assert back.count() == 6
    with pytest.raises(io.WriteError):
        io.write_csv(df, path, "error")
    io.write_csv(df, path, "overwrite")
    again = io.read_delimited(spark, path, header=True, delimiter=",", schema=df.schema)
    assert again.count() == 3


def test_command_line_parsing(tmp_path):
    opts = cli.parse_args(
        ["--metadata", " m ", "--rawdata", "r", "--outputName", "a", "--outputName", " b "], cwd=str(tmp_path)
    )
    assert opts == {"metadata": "m", "rawdata": "r", "outputName": "b",
                    "outputPath": os.path.join(str(tmp_path), "target", "output")}
    for bad in (["--metadata", "m"], ["--metadata", "m", "--rawdata", "r", "--outputName", " "],
                ["--bogus", "x"], ["--metadata"]):
        with pytest.raises(cli.UsageError):
            cli.parse_args(bad)
    assert cli.main([]) == 0
    assert cli.main(["--bogus", "x"]) == 1


def test_command_line_runs_the_job(spark, workdir):
    layout = _write(os.path.join(workdir, "layout.csv"), LAYOUT)
    records = _write(os.path.join(workdir, "records.txt"), "\n".join(RECORDS))
    out = os.path.join(workdir, "out")
    argv = ["--metadata", layout, "--rawdata", records, "--outputPath", out, "--outputName", "p"]
    assert cli.main(argv, spark=spark) == 0
    assert _csv_lines(os.path.join(out, "p")) == VALID_CSV
    assert cli.main(["--metadata", layout, "--rawdata", os.path.join(workdir, "missing"),
                     "--outputPath", out, "--outputName", "q"], spark=spark) == 2


def test_incremental_runs_survive_a_stop(spark, sf01, workdir, monkeypatch):
    from fixedcut.plans import cards
    from fixedcut.plans.layout import find_layout_id
    from fixedcut.sources.feeds import FeedTables

    tables = FeedTables(spark, sf01)
    lid = find_layout_id(tables.layout_files, "card_txn", 1)
    out, state = os.path.join(workdir, "out"), os.path.join(workdir, "state")
    cards.convert_new_files(spark, tables, lid, out, state, received_before="2026-02-01T00:00:00Z")
    # The second run stops after moving its valid files, before the rejects.
    real_move = cards.move_new_files
    calls = []

    def stop_on_second(spark_, src, dst):
        calls.append(src)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real_move(spark_, src, dst)

    monkeypatch.setattr(cards, "move_new_files", stop_on_second)
    with pytest.raises(RuntimeError):
        cards.convert_new_files(spark, tables, lid, out, state)
    monkeypatch.setattr(cards, "move_new_files", real_move)
    cards.convert_new_files(spark, tables, lid, out, state)
    cards.convert_new_files(spark, tables, lid, out, state)
    valid = convert.read_back_count(spark, os.path.join(out, "card_txn_v1"))
    rejected = convert.read_back_count(spark, os.path.join(out, "card_txn_v1_err"))
    assert valid == convert.convert_card_txn_v1(spark, sf01).count()
    assert rejected == convert.card_txn_v1_reject_log(spark, sf01).count()


def test_missing_record_column_fails_when_building(spark):
    from fixedcut.operators.records import apply_layout
    from fixedcut.plans.layout import layout_from_rows

    df = spark.createDataFrame([("x",)], "A string")
    with pytest.raises(LayoutError, match="no column 'raw'"):
        apply_layout(df, layout_from_rows([("f", "3", "string")]), column="raw")


def test_layout_split_over_two_files_is_refused(spark, workdir):
    folder = os.path.join(workdir, "layouts")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), "A,3,string\n")
    _write(os.path.join(folder, "b.csv"), "B,2,numeric\n")
    records = _write(os.path.join(workdir, "r.txt"), "abc12")
    with pytest.raises(LayoutError, match="exactly one layout file"):
        convert.convert_to_csv(spark, folder, records, os.path.join(workdir, "out"), "t")
    assert not os.path.exists(os.path.join(workdir, "out"))


def test_repeated_names_can_be_stored(spark, sf001, workdir):
    converted = convert.convert_dup_names(spark, sf001)
    assert converted.columns == ["A", "A_2", "A_3"]
    converted.write.parquet(os.path.join(workdir, "stored"))


def test_quarantine_drops_lines_that_were_corrected(spark, workdir):
    from fixedcut.plans.multi import convert_every_feed_to, quarantine_rejects
    from fixedcut.sources.feeds import FeedTables

    # One file with one reading, made up for the test: first faulty, then right.
    def tables(depth):
        folder = os.path.join(workdir, depth)
        given = {
            "layout_files": [(1, "buoys", 1, LAYOUT)],
            "feed_files": [(7, 1)],
            "feed_lines": [(7, 1, _reading("AB-1", depth, "2024-05-06", "cd"))],
        }
        schemas = {
            "layout_files": "layout_id long, layout string, version int, body string",
            "feed_files": "file_id long, layout_id long",
            "feed_lines": "file_id long, line_no long, data string",
        }
        for name, rows in given.items():
            spark.createDataFrame(rows, schemas[name]).write.parquet(f"{folder}/{name}.parquet")
        return FeedTables(spark, folder)

    kept, out = os.path.join(workdir, "quarantine"), os.path.join(workdir, "out")
    assert quarantine_rejects(spark, tables("deep"), kept).count() == 1
    assert quarantine_rejects(spark, tables("4.5"), kept).count() == 0
    for depth, wanted in (("deep", (0, 1)), ("4.5", (1, 0))):
        report = convert_every_feed_to(spark, FeedTables(spark, os.path.join(workdir, depth)), out).collect()
        assert [(r.valid_lines, r.rejected_lines) for r in report] == [wanted]


def test_csv_keeps_times_to_the_microsecond(spark, workdir):
    times = ["2026-01-01 00:00:00.123456", "2026-01-01 23:59:59.000001", "1890-05-05 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").selectExpr(
        "t", "cast(t as timestamp) AS at", "cast(t as timestamp_ntz) AS local"
    )
    back = csv_roundtrip(df, f"{workdir}/times")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
