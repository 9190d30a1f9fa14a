"""Headed CSV files of sales records and lookups.

A file is read whole, since a line break may stand inside quotes, and cut into records by one
regular expression. Its own header binds the fields by name, so files with reordered or extra
fields load alike. Files that lack a required field are rejected by name; records with surplus
fields or text that is no number are quarantined with the name of their file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.schema import SOURCE_HEADERS
from motorlens.session import materialize
from motorlens.sources.extract import NUMBER_PATTERN, NUMERIC_TYPES, REQUIRED_FIELDS

# Texts that stand for a missing value in any column.
MISSING_VALUES: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
INFINITE = r"(?i)^[+-]?inf(inity)?$"

# A field in quotes, in which a doubled quote is one quote, or text up to the next comma or line
# feed. A quote that never closes runs to the end. Possessive repeats keep no state.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+)?+|[^",\n][^,\n]*+)?+'
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"
FIELD_PATTERN = rf",({_FIELD})"
QUOTED = r'(?s)^"((?:[^"]++|"")*+)"$'


def _records(content: Column) -> Column:
    """The non-empty records of a file's text, without their line ends."""
    records = F.regexp_extract_all(F.regexp_replace(content, "^﻿", ""), F.lit(RECORD_PATTERN), 1)
    return F.filter(F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")


def _fields(record: Column) -> Column:
    """The fields of a record, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    inner = lambda f: F.regexp_replace(F.regexp_extract(f, QUOTED, 1), '""', '"')
    return F.transform(raw, lambda f: F.when(f.rlike(QUOTED), inner(f)).otherwise(f))


def _number(text: Column, dtype: str) -> Column:
    """The value of a number field; null when the text is no finite number, or one that the
    column can't hold as it is. Infinities are values of doubles alone."""
    number = F.when(text.rlike(NUMBER_PATTERN), text)
    if dtype == "double":
        endless = F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
        return F.when(text.rlike(INFINITE), endless).otherwise(number.try_cast("double"))
    # An array of one element, so that the parsed number is not parsed again in each place.
    exact = F.array(number.try_cast("decimal(38,18)"))
    return F.get(F.transform(exact, lambda x: F.when(x == x.try_cast(dtype).cast("decimal(38,18)"), x.try_cast(dtype))), F.lit(0))


@dataclass
class SalesFiles:
    """What sales files hold: typed records, files without a required field, bad records."""

    records: DataFrame
    rejected: DataFrame  # file_name, missing: the fields that the header lacks
    quarantined: DataFrame  # file_name, record_no (the header is 1), reason, record


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) of every file under a folder, in subfolders too."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))


def load_sales_files(files: DataFrame) -> SalesFiles:
    """Sales records of whole CSV files, given as (file_name, content).

    Every file is parsed once: its records are written with their status under the checkpoint
    folder and split into the results from there. Fields missing at the end of a record are
    null. Files without any text lack every field. Null contents are empty.
    """
    # An explode of one element keeps its value as a column: what follows reads it instead of
    # parsing again.
    keep = lambda df, value, name: df.select("*", F.explode(F.array(value)).alias(name))
    required = F.array(*map(F.lit, REQUIRED_FIELDS))
    cut = files.select("file_name", _records(F.coalesce("content", F.lit(""))).alias("records"))
    headed = keep(cut, F.coalesce(_fields(F.get("records", F.lit(0))), F.array().cast("array<string>")), "header")
    # Each record carries where its fields stand, not its file's header, let alone all records:
    # the rows of a file then take memory in proportion to its size.
    placed = headed.select(
        "file_name",
        F.array_except(required, "header").alias("missing"),
        F.size("header").alias("width"),
        F.transform(required, lambda f: F.array_position("header", f).cast("int") - 1).alias("places"),
        "records",
    )
    single = placed.select("file_name", "missing", "width", "places", F.posexplode_outer("records").alias("at", "record"))
    single = single.where((F.coalesce("at", F.lit(0)) == 0) | (F.size("missing") == 0))
    split = keep(single, _fields(F.col("record")), "fields")
    found = F.transform("places", lambda at: F.get("fields", at))
    texts = keep(split, F.transform(found, lambda x: F.when(~F.trim(x).isin(*MISSING_VALUES), x)), "texts")
    typed = []
    for at, field in enumerate(REQUIRED_FIELDS):
        text = F.get("texts", F.lit(at))
        typed.append((_number(F.trim(text), NUMERIC_TYPES[field]) if field in NUMERIC_TYPES else F.get(found, F.lit(at))).alias(SOURCE_HEADERS[field]))
    valued = keep(texts, F.struct(*typed), "values")
    unread = F.array(*[F.when(F.col("values")[SOURCE_HEADERS[f]].isNull(), F.get("texts", F.lit(at))) for at, f in enumerate(REQUIRED_FIELDS) if f in NUMERIC_TYPES])
    status = (
        F.when(F.size("missing") > 0, "missing_field")
        .when(F.coalesce("at", F.lit(0)) == 0, "header")
        .when(F.size("fields") > F.col("width"), "field_count")
        .when(F.exists(unread, lambda x: F.coalesce(~F.trim(x).rlike(INFINITE), F.lit(False))), "bad_number")
        .otherwise("ok")
    )
    judged = keep(valued, status, "status")
    model = F.when(~F.col("values.model").isin(*MISSING_VALUES), F.col("values.model")).alias("model")
    columns = [model if c == "model" else F.col(f"values.{c}") for c in SOURCE_HEADERS.values()]
    parsed = materialize(judged.select("file_name", (F.col("at") + 1).alias("record_no"), "status", "missing", F.when(F.col("status") != "ok", F.col("record")).alias("record"), *columns), "sales-csv")
    order = ["model", "year", "region_id", "color_id", "fuel_type_id", "transmission_id", "sales_class_id", "engine_size_l", "mileage_km", "price_usd", "sales_volume"]
    return SalesFiles(
        parsed.where("status = 'ok'").select(*order),
        parsed.where("status = 'missing_field'").select("file_name", "missing"),
        parsed.where("status in ('field_count', 'bad_number')").select("file_name", "record_no", F.col("status").alias("reason"), "record"),
    )


def scan_dimension_csv(spark: SparkSession, path: str, label: str) -> DataFrame:
    """A lookup CSV with the fields ``label`` and ``Id``, in any order, as ``(id int, label
    string)``. Labels stay exact."""
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True, emptyValue="")
    if "Id" not in raw.columns or label not in raw.columns:
        raise ValueError(f"lookup CSV needs columns {label!r} and 'Id', has {raw.columns}")
    return raw.select(F.trim("Id").cast("int").alias("id"), F.col(f"`{label}`").alias("label"))
