"""Dealer CSV extracts delivered as lines: header binding, parsing, rejects.

An extract arrives as rows ``(file_name, line_no, line)``. Line 1 of a file is its header,
which names the fields in any order; other lines are comma-separated values, double-quoted
where needed (a doubled quote inside quotes is one quote). Parsing is plain Spark SQL:
fields come from one regular expression, the header is joined to its file's lines by
``file_name``, and typed values come from guarded casts. No row passes through Python.

Outputs:

- records: one typed sales row per good data line, keyed by ``(file_name, line_no)``;
- rejects: one row per file whose header lacks a required field (``missing_field``), and
  per data line with the wrong number of fields (``field_count``) or a value that is not
  a number (``bad_number``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.schema import PRICE_TYPE, SALES_FIELDS, SOURCE_HEADERS
from motorlens.session import materialize

# Text that stands for a missing number, compared after trimming spaces.
MISSING_MARKERS: tuple[str, ...] = ("", "NaN", "nan", "n/a", "NULL")
# Text that stands for an infinite number; only the engine size keeps it.
INFINITY_MARKERS: tuple[str, ...] = ("inf", "-inf")

# A field is text up to the next comma outside double quotes; a quote that never closes
# runs to the end. The line is read with a comma in front, so every match starts at a
# separator and is never empty. Possessive repeats keep no state for long fields.
FIELD_PATTERN = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^"]*+)?+)'
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spark type of each numeric source field.
NUMERIC_TYPES: dict[str, str] = {
    "Year": "int",
    "Region": "int",
    "Color": "int",
    "Fuel_Type": "int",
    "Transmission": "int",
    "Sales_Classification": "int",
    "Engine_Size_L": "double",
    "Mileage_KM": "bigint",
    "Price_USD": PRICE_TYPE.simpleString(),
    "Sales_Volume": "bigint",
}
REQUIRED_FIELDS: tuple[str, ...] = tuple(SOURCE_HEADERS)

RECORD_COLUMNS: tuple[str, ...] = (
    "file_name", "line_no", "model", "year", "region_id", "color_id", "fuel_type_id", "transmission_id",
    "sales_class_id", "engine_size_l", "mileage_km", "price_usd", "sales_volume",
)
REJECT_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "reason", "line")

# Layout of a written records table (year is its partition column).
RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in SALES_FIELDS if n != "loaded_at"]
)


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(text: Column) -> Column:
    """The fields of a CSV line, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.rlike(r'^"(?:[^"]++|"")*+"$')
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, lambda x: unquote(x))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; re-deliveries repeat the same text."""
    return lines.dropDuplicates(["file_name", "line_no"])


def _header_columns(header_line: Column) -> list[Column]:
    """Width, completeness and required-field positions of a header line."""
    fields = split_fields(strip_carriage_return(header_line))
    complete = F.lit(True)
    for name in REQUIRED_FIELDS:
        complete = complete & (F.array_position(fields, name) > 0)
    return [
        F.size(fields).alias("_width"),
        complete.alias("_complete"),
        *[F.array_position(fields, name).cast("int").alias(f"_pos_{name}") for name in REQUIRED_FIELDS],
    ]


def header_table(lines: DataFrame) -> DataFrame:
    """Per file: the header's stored text, field count, the 1-based position of every
    required field (0 if absent) and whether all are present."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("_header_line"))
    return headers.select("file_name", "_header_line", *_header_columns(F.col("_header_line")))


def _typed(text: Column, field: str) -> tuple[Column, Column]:
    """(value, ok) for one numeric field: missing markers give null, infinity markers give
    +/-inf for the engine size and null elsewhere, numbers are cast; anything else is bad."""
    t = F.trim(text)
    dtype = NUMERIC_TYPES[field]
    missing = t.isin(*MISSING_MARKERS)
    infinite = t.isin(*INFINITY_MARKERS)
    number = t.rlike(NUMBER_PATTERN)
    if dtype in ("int", "bigint"):
        cast = F.coalesce(t.try_cast(dtype), t.try_cast("double").try_cast(dtype))
    else:
        cast = t.try_cast(dtype)
    value = F.when(number, cast)
    if field == "Engine_Size_L":
        value = F.when(infinite, F.when(t == "-inf", F.lit(float("-inf"))).otherwise(F.lit(float("inf")))).otherwise(
            value
        )
    ok = missing | infinite | value.isNotNull()
    return value.cast(dtype), ok


def line_fields(joined: DataFrame) -> DataFrame:
    """Add, to lines that carry their file's header columns (``_width``, ``_complete``,
    ``_pos_*``), the text without its carriage return (``_text``), every typed record
    column and ``_status`` ('ok', 'field_count' or 'bad_number'). Nothing is filtered."""
    data = joined.withColumn("_text", strip_carriage_return(F.col("line")))
    # An explode of one element keeps the fields as a column: filters and casts above it then
    # read them instead of splitting the line again.
    data = data.select("*", F.explode(F.array(split_fields(F.col("_text")))).alias("_f"))
    values = {}
    oks = []
    for field in REQUIRED_FIELDS:
        pos = F.col(f"_pos_{field}")
        raw = F.when(pos > 0, F.try_element_at(F.col("_f"), pos))
        if field == "Model":
            values["model"] = raw
            continue
        value, ok = _typed(raw, field)
        values[SOURCE_HEADERS[field]] = value
        oks.append(ok)
    all_ok = F.lit(True)
    for ok in oks:
        all_ok = all_ok & ok
    status = (
        F.when(F.size("_f") != F.col("_width"), F.lit("field_count"))
        .when(~all_ok, F.lit("bad_number"))
        .otherwise(F.lit("ok"))
    )
    return data.select("*", *[values[c].alias(c) for c in RECORD_COLUMNS[2:]], status.alias("_status"))


def is_data_line() -> Column:
    """A non-empty data line of a file whose header has every required field."""
    return (F.col("line_no") > 1) & F.col("_complete") & (F.col("_text") != "")


def parse_with_headers(joined: DataFrame) -> DataFrame:
    """Parse data lines that already carry their file's header columns. Lines of
    incomplete files and empty lines give nothing.

    Returns every remaining line with its typed fields, ``_status`` and the stored ``line``.
    """
    return line_fields(joined).where(is_data_line()).select(*RECORD_COLUMNS, "_status", "line")


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines of files with a complete header, bound by header name (see
    ``parse_with_headers``). The header table is joined by ``file_name``."""
    joined = lines.where(F.col("line_no") > 1).join(headers.where(F.col("_complete")), "file_name", "inner")
    return parse_with_headers(joined)


def records_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_status") == "ok").select(*RECORD_COLUMNS)


def line_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_status") != "ok").select(
        "file_name", "line_no", F.col("_status").alias("reason"), "line"
    )


def file_rejects(headers: DataFrame) -> DataFrame:
    return headers.where(~F.col("_complete")).select(
        "file_name", F.lit(1).cast("bigint").alias("line_no"), F.lit("missing_field").alias("reason"),
        F.col("_header_line").alias("line"),
    )


@dataclass
class ExtractResult:
    records: DataFrame
    rejects: DataFrame


def parse_extract(lines: DataFrame) -> ExtractResult:
    """Parse extract lines into typed records and rejects (batch).

    Lines are parsed once: they are written with their status under the checkpoint folder,
    from which both results are read.
    """
    unique = distinct_lines(lines.select("file_name", "line_no", "line"))
    headers = header_table(unique)
    parsed = materialize(parse_lines(unique, headers), "extract-lines")
    return ExtractResult(records_of(parsed), file_rejects(headers).unionByName(line_rejects(parsed)))


def write_records(records: DataFrame, path: str) -> None:
    """Write records as a Parquet table partitioned by year."""
    records.write.mode("errorifexists").partitionBy("year").parquet(path)


def read_records(spark, path: str) -> DataFrame:
    """Read a records table written by ``write_records`` back in record column order."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
