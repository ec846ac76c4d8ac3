"""Tables of numbers that scanning tasks look up by key, so that texts need not be shuffled to meet them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farebox.llm.shared import map_array, write_array


@lru_cache(maxsize=1024)
def _map(folder: str, name: str) -> np.ndarray:
    return map_array(folder, name, np.int64)


@dataclass
class Lookup:
    """A table of longs, ordered by its first column and stored in the shared folder in ranges of that column."""

    folder: str
    name: str
    columns: int
    parts: np.ndarray
    last: np.ndarray

    def _part(self, part: int) -> np.ndarray:
        return _map(self.folder, f"{self.name}-{part}").reshape(self.columns, -1)

    def rows(self, key: int) -> np.ndarray:
        """The other columns of all rows with this key."""
        i = int(np.searchsorted(self.last, key))
        if i == len(self.last):
            return np.zeros((self.columns - 1, 0), np.int64)
        table = self._part(self.parts[i])
        return table[1:, slice(*np.searchsorted(table[0], [key, key + 1] if key < 2**63 - 1 else [key, key]))]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys occur."""
        order = np.argsort(keys)
        found, cuts = np.zeros(len(keys), bool), np.searchsorted(keys, self.last, "right", sorter=order)
        start = 0
        for part, stop in zip(self.parts, cuts):
            if stop > start:
                known, wanted = self._part(part)[0], keys[order[start:stop]]
                found[order[start:stop]] = known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted
            start = max(start, stop)
        return found

    def values(self, keys: np.ndarray, column: int = 1) -> np.ndarray:
        """A column of each key's row, -1 for keys that do not occur. Keys must be unique in the table."""
        order = np.argsort(keys)
        out, cuts = np.full(len(keys), -1, np.int64), np.searchsorted(keys, self.last, "right", sorter=order)
        start = 0
        for part, stop in zip(self.parts, cuts):
            if stop > start:
                table, wanted = self._part(part), keys[order[start:stop]]
                at = np.minimum(np.searchsorted(table[0], wanted), table.shape[1] - 1)
                out[order[start:stop]] = np.where(table[0][at] == wanted, table[column][at], -1)
            start = max(start, stop)
        return out


def lookup(table: DataFrame, folder: str, name: str) -> Lookup:
    """Store a table of longs for lookups by its first column."""
    key = table.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches if batch.num_rows]
        if rows:
            values, part = np.concatenate(rows, axis=1), TaskContext.get().partitionId()
            write_array(folder, f"{name}-{part}", values.reshape(-1))
            yield pa.RecordBatch.from_pydict({"part": [part], "last": [int(values[0, -1])]})

    parts = max(1, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = table.repartitionByRange(parts, key).sortWithinPartitions(key)
    found = sorted(ordered.mapInArrow(run, "part long, last long").collect(), key=lambda row: row.last)
    return Lookup(folder, name, len(table.columns), *(np.array([row[i] for row in found], np.int64) for i in (0, 1)))
