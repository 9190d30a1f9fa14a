"""Extract parsing against a brute-force reading with Python's csv module."""

import csv
import re

import pytest

from pyspark.sql import functions as F

from motorlens.sources.extract import REQUIRED_FIELDS, parse_extract, split_fields

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
MARKERS = {"", "NaN", "nan", "n/a", "NULL", "inf", "-inf"}


def brute_force(lines):
    text = {}
    for f, n, line in lines:
        text[(f, n)] = line
    headers = {}
    for (f, n), line in text.items():
        if n == 1:
            headers[f] = next(csv.reader([line[:-1] if line.endswith("\r") else line]))
    records, rejects = {}, {}
    for (f, n), line in text.items():
        if f not in headers:
            continue
        header = headers[f]
        if not set(REQUIRED_FIELDS) <= set(header):
            if n == 1:
                rejects[(f, n)] = "missing_field"
            continue
        if n == 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            continue
        fields = next(csv.reader([body]))
        if len(fields) != len(header):
            rejects[(f, n)] = "field_count"
            continue
        values = dict(zip(header, fields))
        bad = any(
            not (values[h].strip(" ") in MARKERS or NUMBER.fullmatch(values[h].strip(" ")))
            for h in REQUIRED_FIELDS
            if h != "Model"
        )
        if bad:
            rejects[(f, n)] = "bad_number"
        else:
            records[(f, n)] = values
    return records, rejects


# Made-up extract lines for the test: quoting, carriage returns, padding, markers, junk,
# a file without a required field and one whose header arrives with extra fields.
HANDMADE = [
    ("a.csv", 1, "Model,Year,Region,Color,Fuel_Type,Engine_Size_L,Mileage_KM,Price_USD,Sales_Volume,Sales_Classification,Transmission\r"),
    ("a.csv", 2, '"R6 ""Night"" Crossover, Launch",2021,1,2,3, 2.5 ,100,45000.50,10,1,2\r'),
    ("a.csv", 3, "K1,2020,1,2,3,inf,NaN,n/a,NULL,1,2\r"),
    ("a.csv", 4, "K1,2020,1,2,3,-inf,,,,1,inf\r"),
    ("a.csv", 5, "K1,2020,1,2,3,12a,1,1,1,1,2\r"),
    ("a.csv", 6, "K1,2020,1,2\r"),
    ("a.csv", 7, "\r"),
    ("a.csv", 2, '"R6 ""Night"" Crossover, Launch",2021,1,2,3, 2.5 ,100,45000.50,10,1,2\r'),
    ("b.csv", 1, "Price_USD,Dealer_Code,Model,Year,Region,Color,Fuel_Type,Engine_Size_L,Mileage_KM,Sales_Volume,Sales_Classification,Transmission"),
    ("b.csv", 2, "43595,D1, K3 Saloon ,2019,2,3,4,0,12,7,2,1"),
    ("b.csv", 3, "43595,D1,,2019,2,3,4,0,12,7,2,1,extra"),
    ("c.csv", 1, "Model,Year,Region,Color,Fuel_Type,Engine_Size_L,Mileage_KM,Price_USD,Sales_Volume,Transmission"),
    ("c.csv", 2, "K1,2020,1,2,3,1.5,1,1,1,2"),
    ("d.csv", 2, "K1,2020,1,2,3,1.5,1,1,1,1,2"),
]


def test_handmade_lines(spark):
    lines = spark.createDataFrame(HANDMADE, "file_name string, line_no bigint, line string")
    result = parse_extract(lines)
    records = {(r.file_name, r.line_no): r for r in result.records.collect()}
    rejects = {(r.file_name, r.line_no): r.reason for r in result.rejects.collect()}
    assert set(records) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)}
    assert rejects == {("a.csv", 5): "bad_number", ("a.csv", 6): "field_count", ("b.csv", 3): "field_count", ("c.csv", 1): "missing_field"}
    r = records[("a.csv", 2)]
    assert (r.model, r.engine_size_l, float(r.price_usd), r.transmission_id) == ('R6 "Night" Crossover, Launch', 2.5, 45000.5, 2)
    assert records[("a.csv", 3)].engine_size_l == float("inf") and records[("a.csv", 3)].mileage_km is None
    assert records[("a.csv", 4)].engine_size_l == float("-inf") and records[("a.csv", 4)].transmission_id is None
    b = records[("b.csv", 2)]
    assert (b.model, b.year, b.sales_volume, float(b.price_usd)) == (" K3 Saloon ", 2019, 7, 43595.0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_root, dataset):
    path = f"{data_root}/{dataset}/sales_extract_lines.parquet"
    lines = spark.read.parquet(path)
    expected_records, expected_rejects = brute_force([tuple(r) for r in lines.collect()])
    result = parse_extract(lines)
    records = {(r.file_name, r.line_no): r for r in result.records.collect()}
    rejects = {(r.file_name, r.line_no): r.reason for r in result.rejects.collect()}
    assert set(records) == set(expected_records)
    assert rejects == expected_rejects
    for key, values in list(expected_records.items())[:500]:
        assert records[key].model == values["Model"]


def test_fields_split_only_at_commas_outside_quotes(spark):
    # Made-up lines: text after a closing quote, a quoted comma inside a field, a field of a
    # million characters, and a quote that never closes.
    long_text = "x" * 1_000_000
    lines = {'"100"abc,2': ['"100"abc', "2"], 'K1 "a,b",2': ['K1 "a,b"', "2"], f'"{long_text}",2': [long_text, "2"], '1,"2,3': ["1", '"2,3'], '"a ""b"", c",,': ['a "b", c', "", ""], "": [""]}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.f for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()} == lines
