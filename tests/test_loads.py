"""Tests for the load rules and readers. All records, including the corrupt ones, are synthetic."""

import gzip
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from playmart.errors import BadRecordError, PathListError
from playmart.plans import loads
from playmart.schemas import STAGING_LOGS, STAGING_SONGS, Table, quarantine_of
from playmart.sources.data_folder import DataFolder
from playmart.sources.path_lists import paths_from_column_names, parse_json_path
from playmart.sources.records import parse_records
from tests.builders import (
    LOG_PATHS,
    list_input_files,
    play,
    record,
    settings,
    write_delivery,
    write_files,
)
from tests.compare import assert_same_rows

SAMPLE_TABLE = Table(
    "sample",
    {
        "text": "string",
        "gender": "string",
        "small": "int",
        "big": "bigint",
        "real": "double",
    },
)


def parse_bodies(spark, bodies, table=SAMPLE_TABLE, paths=None):
    raw = pa.table(
        {
            "file_path": ["f"] * len(bodies),
            "line_no": range(len(bodies)),
            "body": bodies,
        }
    )
    rows = parse_records(
        spark.createDataFrame(raw).repartition(2),
        table,
        paths or paths_from_column_names(table),
    ).collect()
    return {bodies[row.line_no]: row for row in rows}


def get_load_outcomes(spark, column, values):
    """Map each JSON value to its parsed value in the given column, or to its rejection reason."""
    rows = parse_bodies(spark, [f'{{"{column}":{value}}}' for value in values])
    return {
        value: (row := rows[f'{{"{column}":{value}}}']).reason or row[column]
        for value in values
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing(spark, ansi):
    valid = {
        "12": 12,
        '"12"': 12,
        "12.0": 12,
        '"12.00"': 12,
        "1.2e1": 12,
        '"1200E-2"': 12,
        "-0": 0,
        '"-0.0e9"': 0,
    }
    valid |= {
        '""': None,
        "null": None,
        "1500.0": 1500,
        '"-10.0"': -10,
        "2147483647": 2**31 - 1,
    }
    valid |= {"-2147483648.0": -(2**31)}
    invalid = [
        "12.5",
        '"0.1"',
        "2147483648",
        '"2147483648.0"',
        '"+1"',
        '"01"',
        '" 1"',
        '"1\\n"',
        '"1."',
        '"١"',
        "true",
    ]
    invalid += [
        "[1]",
        '"1.000000000000000000000000000001"',
        '"1e999999999"',
        '"1e-999999999"',
        '"null"',
        '" "',
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert get_load_outcomes(
            spark, "small", [*valid, *invalid]
        ) == valid | dict.fromkeys(invalid, "bad_number")


def test_bigint_parsing_preserves_precision(spark):
    expected = {
        "9223372036854775807.0": 2**63 - 1,
        '"9007199254740993.0"': 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    expected |= {
        "9223372036854775808": "bad_number",
        "1e19": "bad_number",
        "1e18": 10**18,
    }
    assert get_load_outcomes(spark, "big", list(expected)) == expected


def test_unquoted_numbers_are_not_coerced_to_double(spark):
    expected = {
        "9007199254740993e0": 2**53 + 1,
        "1.234567890123456789e18": 1234567890123456789,
    }
    expected |= {"9.223372036854775807e18": 2**63 - 1, "7." + "0" * 1200: 7, "0e999": 0}
    expected |= dict.fromkeys(
        ["1e-400", "1e400", "1." + "0" * 50 + "1", "9.223372036854775808e18"],
        "bad_number",
    )
    assert get_load_outcomes(spark, "big", list(expected)) == expected
    assert list(
        get_load_outcomes(spark, "real", ["0." + "3" * 1200, "9" * 1200]).values()
    ) == [1 / 3, "bad_number"]

    literals = [
        "1e400",
        "-1E+400",
        "10000000.5",
        "1.50",
        "-0",
        '[1e400,"2e3\\"4",{"k":0.10}]',
    ]
    assert get_load_outcomes(spark, "text", literals) == dict(zip(literals, literals))


def test_ignored_fields_may_exceed_parser_limits(spark):
    key, number = "k" * 60_000, "1" * 1200
    valid = [
        f'{{"{key}":1,"small":7}}',
        f'{{"x":[{number},"{key}"],"small":7}}',
        f'{{"a{key}":1,"b{key}":2,"small":7}}',
    ]
    invalid = [f'{{"{key}":1,"{key}":2}}', f'{{"{key}\\x":1}}']
    invalid += [f'{{"x":0{number}}}', f'{{"x":{number}.}}', f"{{{number}:1}}"]
    rows = parse_bodies(spark, valid + invalid)
    assert [rows[body].reason or rows[body].small for body in valid + invalid] == [
        7
    ] * 3 + ["malformed"] * 5


def test_double_parsing(spark):
    valid = {"1.5": 1.5, '"-2.5e2"': -250.0, "7": 7.0, '""': None, "0.00000001": 1e-8}
    valid |= {"0.30000000000000004": 0.1 + 0.2}
    invalid = [
        "1e999",
        '"1e999"',
        '"NaN"',
        '"Infinity"',
        '"1.5d"',
        '"3:25"',
        '".5"',
        '"0x1p3"',
        "false",
        "{}",
    ]
    assert get_load_outcomes(
        spark, "real", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid, "bad_number")


def test_string_parsing(spark):
    expected = {
        '" a "': " a ",
        '""': "",
        '"\\u00e9\\n\\ud83d\\ude00"': "é\n😀",
        '"1.50"': "1.50",
        '"{ }"': "{ }",
    }
    expected |= {
        "1979": "1979",
        "12.0": "12.0",
        "true": "true",
        '{"b": [1, null], "a": "x"}': '{"b":[1,null],"a":"x"}',
    }
    expected |= {
        f'"{"é" * 128}"': "é" * 128,
        f'"{"é" * 128}x"': "too_long",
        '"null"': "null",
    }
    assert get_load_outcomes(spark, "text", list(expected)) == expected
    assert get_load_outcomes(spark, "gender", ['"F"', '"é"']) == {
        '"F"': "F",
        '"é"': "too_long",
    }


def test_record_must_be_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \n{"small": 1}\r\n',
        '{"Small":"x","other":{"small":1}}',
        '{"a":{"k":1},"b":{"k":1}}',
    ]
    invalid = [
        "{",
        "[{}]",
        "1",
        '"{}"',
        "null",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{},1]",
        "{},",
        "{'a':1}",
        "{a:1}",
    ]
    invalid += [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":1,"\\u0061":2}',
        '{"a":[{"k":1,"k":1}]}',
        "\f",
    ]
    rows = parse_bodies(spark, [*valid, *invalid, "", " \t\r\n", None])
    errors = {
        body: (row.reason, row.column_name, row.body) for body, row in rows.items()
    }
    assert errors == dict.fromkeys(valid, (None, None, None)) | {
        body: ("malformed", None, body) for body in invalid
    }


def test_reports_first_invalid_column(spark):
    (row,) = parse_bodies(spark, ['{"real":"x","small":"y","gender":"ab"}']).values()
    assert (row.column_name, row.reason) == ("gender", "too_long")


def test_json_paths_traverse_objects_and_arrays(spark):
    expected = {
        "$.a.b[1]": "y",
        "$['c.d']['e f']": "z",
        """$["it's"]""": "q",
        "$['why?']": "w",
        "$['']": "e",
    }
    expected |= {"$['a.b?']": "p", "$['*']": "s", "$['back\\slash']": "b"}
    missing_paths = ["$.a.b[2]", "$.a[0]", "$.a.b.c", "$.A.b[0]", "$.n.x", "$.c.d"]
    body = {
        "a": {"b": ["x", "y"]},
        "c.d": {"e f": "z"},
        "it's": "q",
        "why?": "w",
        "": "e",
        "n": None,
    }
    body |= {"a.b?": "p", "*": "s", "back\\slash": "b"}
    paths = [*expected, *missing_paths]
    table = Table("sample", {f"c{n}": "string" for n in range(len(paths))})
    (row,) = parse_bodies(
        spark, [json.dumps(body)], table, [parse_json_path(path) for path in paths]
    ).values()
    assert dict(zip(paths, row)) == expected | dict.fromkeys(missing_paths)


@pytest.mark.parametrize("path", ["", "$", "a.b", "$.", "$[-1]", "$['a'", "$[a]", 3])
def test_rejects_invalid_json_paths(path):
    with pytest.raises(PathListError):
        parse_json_path(path)


@pytest.mark.parametrize(
    "text", [json.dumps({"jsonpaths": ["$.a"] * 17}), "{}", "[]", "not json"]
)
def test_rejects_invalid_path_list_before_reading_logs(warehouse, tmp_path, text):
    write_files(tmp_path, {"paths.json": text})
    with pytest.raises(PathListError):
        loads.load_logs(
            warehouse, str(tmp_path / "absent"), str(tmp_path / "paths.json")
        )


def test_rejected_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [(f"line {n}" if n % 3 else "{}") if n % 7 else "" for n in range(1, 300)]
    write_files(
        tmp_path / "logs",
        {"a/b/long.json": "\n".join(lines) + "\n", "short.json": "only"},
    )
    write_files(tmp_path, {"paths": LOG_PATHS})
    (tmp_path / "logs/packed.json.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = loads.parse_logs(
            spark, str(tmp_path / "logs"), str(tmp_path / "paths")
        ).collect()
    expected = [
        ("long.json", n, line)
        for n, line in enumerate(lines, start=1)
        if line.startswith("line")
    ]
    expected += [("long.json", None, None)] * lines.count("{}")
    expected += [
        ("short.json", 1, "only"),
        ("packed.json.gz", 1, "one"),
        ("packed.json.gz", 2, "two"),
    ]
    assert_same_rows(
        [(row.file_path.rsplit("/")[-1], row.line_no, row.body) for row in rows],
        expected,
    )


def test_parse_logs_does_not_materialize_raw_text(spark, tmp_path):
    rng = random.Random(1)
    _, logs_dir, paths_file = write_delivery(
        tmp_path, [], [play(n, ignored=rng.randbytes(5000).hex()) for n in range(100)]
    )
    parsed_logs = loads.parse_logs(spark, logs_dir, paths_file)
    assert (
        parsed_logs.count() == 100
        and sum(file.stat().st_size for file in list_input_files(parsed_logs)) < 100_000
    )


def test_events_round_trip_through_json_files(spark, warehouse, rough_data, tmp_path):
    logs = DataFolder(spark, rough_data).logs
    logs.withColumn("folder", col("level") == "free").write.partitionBy("folder").json(
        str(tmp_path / "logs")
    )
    write_files(tmp_path, {"paths.json": LOG_PATHS})
    loaded_logs = loads.load_logs(
        warehouse, str(tmp_path / "logs"), str(tmp_path / "paths.json"), strict=True
    )
    assert loaded_logs.dtypes == list(STAGING_LOGS.columns.items())
    assert_same_rows(loaded_logs.collect(), logs.collect())


def test_bad_song_files_are_quarantined_or_fail_a_strict_load(warehouse, tmp_path):
    bodies = [
        json.dumps(record("SO1"), indent=2),
        record("SO1"),
        "\n",
        record("SO2", year=1.5),
    ]
    songs_dir, _, _ = write_delivery(tmp_path, bodies, [])
    assert [
        row.song_id for row in loads.load_songs(warehouse, songs_dir).collect()
    ] == ["SO1", "SO1"]
    (quarantined_row,) = warehouse.read(quarantine_of(STAGING_SONGS)).collect()
    assert quarantined_row.file_path.endswith("/1/0/3.json")
    assert quarantined_row[1:] == (1, "year", "bad_number", json.dumps(bodies[3]))

    with pytest.raises(
        BadRecordError, match=r"3\.json, line 1: bad_number in column year"
    ):
        loads.load_songs(warehouse, songs_dir, strict=True)
    assert warehouse.read(STAGING_SONGS).count() == 2


def test_corrected_folder_loads_without_duplicating_other_folders(warehouse, tmp_path):
    line = json.dumps(play(1))
    write_files(
        tmp_path,
        {
            "paths.json": LOG_PATHS,
            "logs/a/1.json": f"{line}\n{line}",
            "logs/b/1.json": f"{line}\n{{",
        },
    )

    def load():
        status_df = loads.load_valid_folders(
            warehouse, str(tmp_path / "logs"), str(tmp_path / "paths.json")
        )
        return {
            row.folder[-1]: (row.accepted, row.first_bad_line, row.loaded_rows)
            for row in status_df.collect()
        }

    assert load() == {"a": (True, None, 2), "b": (False, 2, 0)}
    write_files(tmp_path, {"logs/b/1.json": line})
    assert load() == {"a": (True, None, 2), "b": (True, None, 1)}
