"""Parse raw JSON text into typed rows and validate them against the load rules.

* A whitespace-only body is skipped as blank. Any other body is one record.
* A record is ``malformed`` unless it is exactly one standard JSON object with no duplicate keys.
* A missing value or JSON null becomes null. Keys not mapped to a column are ignored.
* A numeric column accepts a finite JSON number, quoted or not, and treats ``""`` as null. For int and bigint
  the value must be integral (``12.0`` qualifies) and in range. Anything else is a ``bad_number``.
* A string column stores strings unchanged and any other value as compact JSON, preserving the original
  number formatting. A value that exceeds the column width is ``too_long``.

Spark's JSON reader cannot enforce these rules: it drops quoted numbers, and accepts duplicate keys and
trailing text. Each record is therefore parsed once into a variant and validated with built-in expressions.
A variant rounds numbers that have an exponent or very many digits, so in those rare records the number is
re-read from the raw text. One parser limitation remains: a record nested 1,000 levels deep is ``malformed``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from playmart.functions.text import sql_string
from playmart.schemas import DEFAULT_COLUMN_WIDTH, REJECT_COLUMNS, COLUMN_WIDTHS, Table
from playmart.scratch import materialize
from playmart.sources.files import add_line_numbers
from playmart.sources.path_lists import JsonPath, to_spark_path

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_JSON_NUMBER = rf"\A{_NUMBER}\z"
_OBJECT_START = r"\A[ \t\r\n]*\{"
_NOT_BLANK = r"[^ \t\r\n]"

# Maximum number and key lengths that Spark's parser can safely handle.
_MAX_NUMBER_LENGTH = 900
_MAX_KEY_LENGTH = 20_000
# These patterns resume at the previous match and skip whole string literals, so they never match inside one.
_CHARACTER = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING = rf'"{_CHARACTER}*+"'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})'
_LONG_NUMBER_PREFIX = rf"[-+.eE0-9]{{{_MAX_NUMBER_LENGTH}}}"
_NEXT_LONG_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|(?!{_LONG_NUMBER_PREFIX}){_NUMBER})*+){_NUMBER}'
)
_NEXT_LONG_KEY = (
    rf'\G((?:[^"]++|"{_CHARACTER}{{0,{_MAX_KEY_LENGTH}}}+"|{_STRING}(?!\s*:))*+'
    rf'"{_CHARACTER}{{{_MAX_KEY_LENGTH}}}+){_CHARACTER}++"'
)


def parse_bodies(raw_df: DataFrame) -> DataFrame:
    """Parse the non-blank rows of ``raw_df`` for use with ``json_value_sql`` and add a ``malformed`` flag.

    Spark's parser stops after the first value. To detect trailing text, the body is wrapped in an array
    with its own hash as a sentinel: the hash is the second element only if the body was a single value.
    Keys that are too long for the parser are truncated, and numbers that are too long are read as infinity.
    """
    body = col("body")
    records_df = raw_df.filter(_is_non_blank(body))
    records_df = records_df.withColumn("seal", xxhash64(body).cast("string"))
    keys_truncated = when(
        octet_length(body) > _MAX_KEY_LENGTH,
        regexp_replace(body, _NEXT_LONG_KEY, '$1"'),
    )
    keys_truncated = keys_truncated.otherwise(body)
    long_numbers_replaced = regexp_replace(
        keys_truncated, _NEXT_LONG_NUMBER, "$1 1e999 "
    )
    has_many_digits = (octet_length(body) > _MAX_NUMBER_LENGTH) & body.rlike(
        f"[0-9]{{{_MAX_NUMBER_LENGTH // 4}}}"
    )
    sanitized_body = when(has_many_digits, long_numbers_replaced).otherwise(
        keys_truncated
    )
    wrapped_body = concat(lit("["), sanitized_body, lit(","), "seal", lit("]"))
    records_df = records_df.withColumn("sealed", try_parse_json(wrapped_body))
    is_single_value = try_variant_get("sealed", "$[1]", "string").eqNullSafe(
        col("seal")
    )
    is_object = body.startswith("{") | body.rlike(_OBJECT_START)
    return records_df.withColumn(
        "malformed", ~(is_single_value & is_object & is_valid_utf8(body))
    )


def json_value_sql(path: JsonPath, data_type: str) -> str:
    """Build SQL that extracts ``path`` from a ``parse_bodies`` row as ``data_type``; null if missing or not castable."""
    return f"try_variant_get(sealed, {sql_string(to_spark_path((0, *path)))}, '{data_type}')"


def parse_records(
    raw_df: DataFrame, table: Table, paths: Sequence[JsonPath]
) -> DataFrame:
    """Return one row per record with the table's columns, ``file_path``, ``line_no`` and its first validation error.

    ``reason`` is null for valid records. Otherwise ``column_name`` is the first invalid column
    (null for a malformed record), and ``body`` contains the raw text.
    """
    column_paths = dict(zip(table.columns, paths, strict=True))
    cast_exprs = [
        f"{_typed(f'{name}_text', data_type)} AS `{name}`"
        for name, data_type in table.columns.items()
    ]
    typed_df = _with_text_columns(parse_bodies(raw_df), table, column_paths).selectExpr(
        "*", *cast_exprs
    )
    validated_df = typed_df.selectExpr("*", f"{_first_error_sql(table)} AS fault")
    fields = [
        *table.columns,
        "fault.column_name",
        "fault.reason",
        "if(fault IS NULL, NULL, body) AS body",
    ]
    # The generator blocks predicate pushdown, which would repeat the parse for each downstream filter.
    return validated_df.selectExpr(
        f"inline(array(struct({', '.join(fields)})))", "file_path", "line_no"
    )


def parse_lines(
    lines_df: DataFrame, table: Table, paths: Sequence[JsonPath], store: bool = False
) -> DataFrame:
    """Apply ``parse_records`` to ``read_lines`` output. Set ``store`` to materialize the result and avoid reparsing.

    Input without line numbers is parsed as it is read, and the result is always materialized. Line numbers
    are then computed for rejected records only, so the raw text is never copied.
    """
    if "line_no" in lines_df.columns:
        parsed_df = parse_records(lines_df, table, paths)
        return materialize(parsed_df) if store else parsed_df
    body = col("body")
    lines_df = lines_df.withColumns(
        {"counter": monotonically_increasing_id(), "blank": ~_is_non_blank(body)}
    )
    # Blank lines count toward line numbers, so parse them as empty objects to retain them.
    line_position = struct("file_block_start", "counter", "blank").alias("line_no")
    records_df = lines_df.select(
        "file_path",
        line_position,
        when(col("blank"), "{}").otherwise(body).alias("body"),
    )
    parsed_df = materialize(
        parse_records(records_df, table, paths).select("*", "line_no.*").drop("line_no")
    )
    rejected_df = materialize(
        add_line_numbers(parsed_df.filter(col("reason").isNotNull()), parsed_df)
    )
    valid_df = parsed_df.filter(col("reason").isNull() & ~col("blank"))
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).drop(
        "file_block_start", "counter", "blank"
    )


def select_valid_rows(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return the table's columns for records that passed validation."""
    return parsed_df.filter(col("reason").isNull()).select(*table.columns)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the source location, error and raw text of records that failed validation."""
    return parsed_df.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def _is_non_blank(body: Column) -> Column:
    return body.startswith("{") | body.rlike(_NOT_BLANK)


def _with_text_columns(
    records_df: DataFrame, table: Table, column_paths: Mapping[str, JsonPath]
) -> DataFrame:
    """Add each column's value as ``<name>_text``, falling back to the raw body where the variant may be lossy.

    The fallback quotes the body's numbers and prefixes them with its hash (``seal``), which cannot occur
    in the body's own strings.
    """
    parsed_exprs = [
        f"{json_value_sql(path, 'string')} AS {name}_parsed"
        for name, path in column_paths.items()
    ]
    lossy_flags = [
        f"{_text_may_differ_sql(name, table.columns[name], path)} AS {name}_doubted"
        for name, path in column_paths.items()
    ]
    marked_expr = f"""regexp_replace(body, {sql_string(_NEXT_NUMBER)}, concat('$1"', seal, ':$2"'))"""
    marked_expr = f"CASE WHEN {' OR '.join(f'{name}_doubted' for name in column_paths)} THEN {marked_expr} END AS marked"
    text_exprs = [f"""coalesce(
            CASE WHEN {name}_doubted THEN regexp_replace(
                get_json_object(marked, {sql_string(to_spark_path(path))}), concat('"?', seal, ':([^"]+)"?'), '$1'
            ) END,
            {name}_parsed
        ) AS {name}_text""" for name, path in column_paths.items()]
    return (
        records_df.selectExpr("*", *parsed_exprs)
        .selectExpr("*", *lossy_flags)
        .selectExpr("*", marked_expr)
        .selectExpr("*", *text_exprs)
    )


def _text_may_differ_sql(name: str, data_type: str, path: JsonPath) -> str:
    """Build SQL that checks whether a variant's text may differ from the raw JSON.

    Variants sort keys, drop ".0" and round to doubles. The type is only looked up for values that could be
    affected. Digits and the minus sign sort before the colon, so ``< ':'`` finds possible numbers.
    """
    text_col = f"{name}_parsed"
    variant_type = f"schema_of_variant({json_value_sql(path, 'variant')})"
    if data_type == "string":
        may_be_non_string = f"{text_col} < ':' OR startswith({text_col}, '[') OR startswith({text_col}, '{{') OR {text_col} = 'Infinity'"
        return f"CASE WHEN {may_be_non_string} THEN {variant_type} != 'STRING' END"
    if data_type == "double":
        return f"{text_col} = 'Infinity'"
    return f"CASE WHEN contains({text_col}, '.') OR {text_col} = 'Infinity' THEN {variant_type} = 'DOUBLE' END"


def _typed(text_col: str, data_type: str) -> str:
    """Build SQL that casts ``text_col`` to ``data_type``; null if invalid. Cheap common-case checks run first."""
    if data_type == "string":
        return text_col
    return (
        _parse_double_sql(text_col)
        if data_type == "double"
        else _parse_integer_sql(text_col, data_type)
    )


def _parse_double_sql(text_col: str) -> str:
    cast_expr = f"try_cast({text_col} AS double)"
    return f"CASE WHEN {text_col} RLIKE r'{_JSON_NUMBER}' AND abs({cast_expr}) < double('inf') THEN {cast_expr} END"


def _parse_integer_sql(text_col: str, data_type: str) -> str:
    """Build SQL that parses ``text_col`` as an integer; null if invalid.

    A number with a decimal point or exponent is integral if and only if the nearest integer has the same
    significant digits.
    """
    rounded = f"try_cast({text_col} AS decimal(20, 0))"
    digits = f"trim(BOTH '0' FROM regexp_replace({text_col}, '[-.]|[eE].*', ''))"
    return f"""CASE
        WHEN {text_col} IS NULL OR {text_col} = '' THEN NULL
        WHEN string(try_cast({text_col} AS {data_type})) = {text_col} THEN try_cast({text_col} AS {data_type})
        WHEN {text_col} NOT RLIKE r'{_JSON_NUMBER}' THEN NULL
        WHEN {digits} = '' THEN 0
        WHEN abs(try_cast({text_col} AS double)) BETWEEN 1 AND 1e19 AND {digits} = trim(BOTH '-0' FROM string({rounded}))
            THEN try_cast({rounded} AS {data_type})
    END"""


def _first_error_sql(table: Table) -> str:
    """Build SQL for the ``column_name`` and ``reason`` of a typed record's first validation error; null if valid."""
    checks = [("malformed", "NULL", "malformed")]
    for name, data_type in table.columns.items():
        if data_type == "string":
            checks.append(
                (
                    f"octet_length(`{name}`) > {COLUMN_WIDTHS.get(name, DEFAULT_COLUMN_WIDTH)}",
                    f"'{name}'",
                    "too_long",
                )
            )
        else:
            checks.append(
                (f"`{name}` IS NULL AND {name}_text != ''", f"'{name}'", "bad_number")
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN named_struct('column_name', {column}, 'reason', '{reason}')"
        for condition, column, reason in checks
    )
    return f"CASE {when_clauses} END"
