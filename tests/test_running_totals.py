"""Totals at the time of each request, over batches of events in order of time."""

from decimal import Decimal

import pyarrow as pa

from motorlens.operators.running_totals import totals_at_requests

SELECTION = pa.struct([("year_from", pa.int32()), ("year_to", pa.int32()), ("model", pa.list_(pa.string())), ("region_id", pa.list_(pa.int32()))])
SCHEMA = pa.schema([("view_id", pa.int64()), ("selection", SELECTION), ("year", pa.int32()), ("model", pa.string()), ("region_id", pa.int32()), ("volume", pa.int64()), ("revenue", pa.decimal128(38, 2))])


def sale(year, model, region_id, volume, revenue):
    return {"year": year, "model": model, "region_id": region_id, "volume": volume, "revenue": Decimal(revenue)}


def request(view_id, year_from=2000, year_to=2030, model=None, region_id=None):
    selection = {"year_from": year_from, "year_to": year_to, "model": model, "region_id": region_id}
    return {"view_id": view_id, "selection": selection, "volume": 0, "revenue": Decimal(0)}


def totals(*batches):
    found = totals_at_requests(["model", "region_id"])(pa.RecordBatch.from_pylist(batch, schema=SCHEMA) for batch in batches)
    return [tuple(row.values()) for batch in found for row in batch.to_pylist()]


def test_requests_between_sales():
    large = "123456789012345678901234567890.12"
    got = totals(
        [request(1)],
        [sale(2020, "A", 1, 2, large), sale(2021, "A", None, 3, "-0.01"), request(2), request(3, model=["A"], region_id=[1, 9]), sale(2020, "B", 1, 5, "1.00")],
        [request(4, year_to=2020), request(5, model=["C"]), request(6, 2021)],
        [sale(2021, "A", None, 1, "-5.00"), request(7, 2021)],
    )
    assert got == [
        (1, 0, 0, Decimal("0.00")),
        (2, 2, 5, Decimal("123456789012345678901234567890.11")),
        (3, 1, 2, Decimal(large)),
        (4, 2, 7, Decimal("123456789012345678901234567891.12")),
        (5, 0, 0, Decimal("0.00")),
        (6, 1, 3, Decimal("-0.01")),
        (7, 2, 4, Decimal("-5.01")),
    ]


def test_many_combinations():
    sales = [sale(2020, f"M{k}", k % 3, k, "1.00") for k in range(3_000)]
    assert totals(sales[:900], [*sales[900:], request(1, model=["M7", "M2999"]), request(2, region_id=[2])]) == [(1, 2, 3_006, Decimal("2.00")), (2, 1_000, sum(range(2, 3_000, 3)), Decimal("1000.00"))]
