"""Headed CSV files: records across line breaks, fields by name, rejects by file."""

import csv
import io
import math
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from motorlens.schema import SOURCE_HEADERS
from motorlens.sources.csv_files import MISSING_VALUES, load_sales_files, read_whole_files, scan_dimension_csv
from motorlens.sources.extract import NUMERIC_TYPES
from motorlens.sources.tables import read_table

HEADER = "Model,Year,Region,Color,Fuel_Type,Engine_Size_L,Mileage_KM,Price_USD,Sales_Volume,Sales_Classification,Transmission"
LIMITS = {"int": 2**31, "bigint": 2**63}
COLUMNS = ["model", "year", "region_id", "color_id", "fuel_type_id", "transmission_id", "sales_class_id", "engine_size_l", "mileage_km", "price_usd", "sales_volume"]


def load(spark, *contents):
    return load_sales_files(spark.createDataFrame([(f"f{i}.csv", text) for i, text in enumerate(contents)], "file_name string, content string"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quotes_line_breaks_and_field_order(spark):
    content = (
        '"Year",Note,Model,Region,Color,Fuel_Type,Engine_Size_L,Mileage_KM,Price_USD,Sales_Volume,Sales_Classification,Transmission\r\n'
        '2020.0,"a,b","Two\nlines, ""wide""",1,2,3,-Inf,1e3, 99.50 ,7,1,2\r\n'
        "\r\n"
        '"2021","","NA",1,NaN,inf,2.5,null,"",+7.,1\r\n'
        'n/a,x,12" wheel,,,,,,,,,'
    )
    got = load(spark, content)
    assert got.records.columns == COLUMNS
    assert rows(got.records) == sorted([
        ("Two\nlines, \"wide\"", 2020, 1, 2, 3, 2, 1, -math.inf, 1000, Decimal("99.50"), 7),
        (None, 2021, 1, None, None, None, 1, 2.5, None, None, 7),
        ('12" wheel', *[None] * 10),
    ], key=repr)
    assert got.rejected.count() == got.quarantined.count() == 0


def test_bad_records_and_files_are_named(spark):
    good = "M,2020,1,1,1,1.0,1,1.00,1,1,1"
    bad = ["M,2020.7,1,1,1,1.0,1,1.00,1,1,1", "M,12a,1,1,1,1.0,1,1.00,1,1,1", "M,2020,1,1,1,1.0,1,\"1,234\",1,1,1", "M,2020,3000000000,1,1,1.0,1,1.00,1,1,1", "M,2020,1,1,1,1.0,1,1.005,1,1,1"]
    got = load(spark, "\n".join([HEADER, good, *bad, good + ",9"]), HEADER.replace("Price_USD", "Price") + "\n" + good, "", None)
    assert got.records.count() == 1
    every = set(HEADER.split(","))
    assert {r.file_name: set(r.missing) for r in got.rejected.collect()} == {"f1.csv": {"Price_USD"}, "f2.csv": every, "f3.csv": every}
    assert rows(got.quarantined) == [("f0.csv", k + 3, "bad_number", x) for k, x in enumerate(bad)] + [("f0.csv", 8, "field_count", good + ",9")]


def test_records_do_not_carry_their_whole_file(spark):
    """Were the file's text kept with each of its records, this would take 20 GB."""
    got = load(spark, "\n".join([HEADER, *[f"M{k},2020,1,1,1,1.0,1,1.00,1,1,1" for k in range(25_000)]]))
    assert got.records.distinct().count() == 25_000


def test_no_files(spark):
    got = load(spark).records
    assert got.columns == COLUMNS and got.count() == 0


def plain_value(text, dtype):
    """The value of a number field; raises ValueError when it has none."""
    text = text.strip(" ")
    if text in MISSING_VALUES:
        return None
    if re.fullmatch("[+-]?(inf|infinity)", text, re.I):
        return float(text) if dtype == "double" else None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.I):
        raise ValueError(text)
    if dtype == "double":
        return float(text)
    value = Decimal(text)
    if dtype in LIMITS:
        if value != int(value) or not -LIMITS[dtype] <= value < LIMITS[dtype]:
            raise ValueError(text)
        return int(value)
    if value != value.quantize(Decimal("0.01")) or abs(value) >= 10**16:
        raise ValueError(text)
    return value.quantize(Decimal("0.01"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_against_the_csv_module(spark, data_root, dataset):
    files = read_table(spark, os.path.join(data_root, dataset), "sales_csv_files")
    want, rejected, quarantined = [], set(), 0
    for name, content in files.select("file_name", "content").collect():
        records = [r for r in csv.reader(io.StringIO(content or "", newline="")) if r]
        header = records[0] if records else []
        if set(SOURCE_HEADERS) - set(header):
            rejected.add(name)
            continue
        for record in records[1:]:
            try:
                if len(record) > len(header):
                    raise ValueError(record)
                fields = dict(zip(header, record))
                row = {"model": None if fields["Model"] in MISSING_VALUES else fields["Model"]}
                row |= {SOURCE_HEADERS[f]: plain_value(fields.get(f, ""), dtype) for f, dtype in NUMERIC_TYPES.items()}
                want.append(tuple(row[c] for c in COLUMNS))
            except (ValueError, InvalidOperation):
                quarantined += 1
    got = load_sales_files(files)
    assert rows(got.records) == sorted(want, key=repr)
    assert {r.file_name for r in got.rejected.collect()} == rejected and got.quarantined.count() == quarantined


def test_whole_files_are_read_with_their_names(spark, scratch):
    folder = os.path.join(scratch, "exports", "north")
    os.makedirs(folder)
    with open(os.path.join(folder, "a b.csv"), "w", newline="") as file:
        file.write('Model\n"x\ny"\n')
    [row] = read_whole_files(spark, os.path.dirname(folder)).collect()
    assert row.content == 'Model\n"x\ny"\n' and row.file_name.endswith("csv")


def test_lookup_csv_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "region-csv")
    os.makedirs(path)
    with open(os.path.join(path, "region.csv"), "w") as file:
        file.write('Id,Region\n1,"Asia, ""East"""\n2, North America\n')
    assert rows(scan_dimension_csv(spark, path, "Region")) == [(1, 'Asia, "East"'), (2, " North America")]
    with pytest.raises(ValueError):
        scan_dimension_csv(spark, path, "Color")
