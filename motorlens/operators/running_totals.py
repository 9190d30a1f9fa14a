"""Totals of many selections, each at a time of its own, from one pass over the records.

Records and requests stand in one row of events, in order of time. Going through them, a task
keeps the totals so far of each combination of key values that it has met. A request adds up
those that it selects. Memory grows with the combinations, not with records or requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOTALS_SCHEMA = "view_id long, _rows long, _volume long, _revenue decimal(38,2)"
_MEASURES = 6  # rows, units and four 32-bit parts of the revenue, which keep it exact


def _decimal_parts(column: pa.Array) -> np.ndarray:
    """Decimals of 38 digits as four numbers each, lowest part first; the last one has the sign."""
    words = np.frombuffer(column.buffers()[1], dtype="<u4")[column.offset * 4 : (column.offset + len(column)) * 4]
    parts = words.reshape(-1, 4).astype(np.int64)
    parts[:, 3] = parts[:, 3].astype(np.int32)
    return parts


class _Totals:
    """Totals so far per combination of key values, the year being the first key."""

    def __init__(self, n_keys: int):
        self.cells: dict[tuple, int] = {}
        self.values: list[dict] = [{} for _ in range(n_keys)]
        self.codes = np.zeros((n_keys, 1024), dtype=np.int64)
        self.years = np.zeros(1024, dtype=np.int64)
        self.sums = np.zeros((1024, _MEASURES), dtype=np.int64)

    def places(self, cells: list[tuple]) -> np.ndarray:
        for cell in set(cells).difference(self.cells):
            at = self.cells[cell] = len(self.cells)
            if at == len(self.years):
                self.codes, self.years = np.concatenate([self.codes, self.codes], axis=1), np.concatenate([self.years, self.years])
                self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
            self.years[at] = cell[0]
            for k, value in enumerate(cell[1:]):
                self.codes[k, at] = self.values[k].setdefault(value, len(self.values[k]))
        return np.fromiter(map(self.cells.__getitem__, cells), dtype=np.int64, count=len(cells))

    def selected(self, year_from: int, year_to: int, wanted: list[list | None]) -> list[int]:
        """Sums over the cells within the years whose values are listed; None lists all."""
        n = len(self.cells)
        weight = ((self.years[:n] >= year_from) & (self.years[:n] <= year_to)).astype(np.int64)
        for values, codes, listed in zip(self.values, self.codes, wanted):
            if listed is not None:
                times = np.zeros(len(values) + 1, dtype=np.int64)
                for value in listed:
                    if value in values:
                        times[values[value]] += 1
                weight *= times[codes[:n]]
        at = np.flatnonzero(weight)
        return (self.sums[at] * weight[at, None]).sum(axis=0).tolist()


def totals_at_requests(keys: list[str]):
    """A function for ``mapInArrow`` over events in order of time, records before requests.

    Every event has ``view_id`` (null for a record), ``selection`` (year_from, year_to and a list
    or null per key), ``year``, the keys, ``volume`` and ``revenue``, the last two without nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _Totals(len(keys))
        for batch in batches:
            requests = np.flatnonzero(batch.column("view_id").is_valid().to_numpy(zero_copy_only=False))
            is_record = np.ones(batch.num_rows, dtype=bool)
            is_record[requests] = False
            records = batch.filter(pa.array(is_record)) if len(requests) else batch
            places = totals.places(list(zip(*(records.column(k).to_pylist() for k in ["year", *keys]))))
            measures = np.column_stack([np.ones(len(places), dtype=np.int64), records.column("volume").to_numpy(), _decimal_parts(records.column("revenue"))])
            asked = batch.take(pa.array(requests))
            found, done = [], 0
            # Before the k-th request stand as many records as its place less k.
            for before, selection in zip((requests - np.arange(len(requests))).tolist(), asked.column("selection").to_pylist()):
                if before > done:
                    np.add.at(totals.sums, places[done:before], measures[done:before])
                    done = before
                found.append(totals.selected(selection["year_from"], selection["year_to"], [selection[k] for k in keys]))
            np.add.at(totals.sums, places[done:], measures[done:])
            revenue = b"".join(sum(part << 32 * k for k, part in enumerate(sums[2:])).to_bytes(16, "little", signed=True) for sums in found)
            yield pa.RecordBatch.from_arrays(
                [asked.column("view_id"), pa.array([s[0] for s in found], pa.int64()), pa.array([s[1] for s in found], pa.int64()),
                 pa.Array.from_buffers(pa.decimal128(38, 2), len(found), [None, pa.py_buffer(revenue)])],
                names=["view_id", "_rows", "_volume", "_revenue"],
            )

    return run
