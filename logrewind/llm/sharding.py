"""A uniform shuffle of all rows into shards of exact size.

How many rows each input partition sends to each cell (a slice of a shard) is drawn from the
distribution a full random permutation would give. Partitions then deal their rows in random
order, the rows move once, and each cell is put in random order again. Every
row ends in each place with equal chance, and no shard is larger than planned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..shipping import ship_package
from .corpus import stored


def drawn(rng: np.random.Generator, wanted: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn from wanted + others, are wanted ones."""
    total = wanted + others
    mode = (taken + 1) * (wanted + 1) // (total + 2)
    spread = (taken * (wanted / total) * (others / total) * ((total - taken) / max(total - 1, 1))) ** 0.5
    reach = int(10 * spread) + 40  # numbers further from the mode are rarer than a double can tell
    low, high = max(0, taken - others, mode - reach), min(wanted, taken, mode + reach)
    n = np.arange(low, high, dtype=np.float64)
    rise = (wanted - n) * (taken - n) / ((n + 1) * (others - taken + n + 1))  # chance of n + 1 over that of n
    below = np.cumprod(1 / rise[: mode - low][::-1])[::-1]
    chances = np.cumsum(np.concatenate([below, [1.0], np.cumprod(rise[mode - low :])]))
    return min(high, low + int(np.searchsorted(chances, rng.random() * chances[-1], "right")))


def rows_per_cell(part: int, before: np.ndarray, cells: np.ndarray, seed: int) -> np.ndarray:
    """One row of the communication matrix: how many rows partition ``part`` sends to each cell.

    ``before`` holds the number of rows before each partition, and the total. The partitions are
    halved again and again, and the cells' room is split between the halves; each split has
    its own seed, so every task finds the same matrix and needs one row of it only.
    """
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        room, taken = int(before[high] - before[low]), int(before[middle] - before[low])
        first = np.zeros_like(cells)
        for i, size in enumerate(cells.tolist()):
            if taken == 0:
                break
            first[i] = drawn(rng, size, room - size, taken)
            room, taken = room - size, taken - int(first[i])
        cells, low, high = (first, low, middle) if part < middle else (cells - first, middle, high)
    return cells


def shuffle_to_shards(docs: DataFrame, shards: int, seed: int = 9, rows_per_task: int = 10_000, max_cells: int = 512) -> DataFrame:
    """``docs`` with shard (0 to shards - 1) and slot (0 on, without gaps, in each shard).

    Row counts of shards differ by one at most. Nulls, empty texts and repeated rows are
    rows like any other; columns already named shard or slot are replaced. A shard is cut
    into cells of about ``rows_per_task`` rows, at most ``max_cells``, each ordered in one task.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.drop("shard", "slot").select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "dealt-rows")
    parts = {r[0]: r[1] for r in rows.groupBy(F.shiftright("row", 33)).count().collect()}
    order = sorted(parts)
    before = np.concatenate([[0], np.cumsum([parts[p] for p in order], dtype=np.int64)])
    total = int(before[-1])
    slices = min(max_cells, max(1, -(-total // (shards * rows_per_task))))
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)])
    cells = np.array([[n // slices + (c < n % slices) for c in range(slices)] for n in sizes]).ravel()

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, dealt = None, np.empty(0, np.int32)
        for batch in batches:
            ids = batch.to_numpy()
            cell = np.empty(len(ids), np.int32)
            for part in np.unique(ids >> 33).tolist():
                if part != at:
                    counts = rows_per_cell(order.index(part), before, cells, seed)
                    at, dealt = part, np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(cells), dtype=np.int32), counts))
                mine = ids >> 33 == part
                cell[mine] = dealt[ids[mine] & ((1 << 33) - 1)]
            yield pd.Series(cell)

    place = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("row", F.lit(seed)), "row")) - 1
    shard = F.floor(F.col("cell") / slices).cast("int")
    size = F.lit(total // shards) + (shard < total % shards).cast("int")
    piece = F.col("cell") % slices
    start = piece * F.floor(size / slices) + F.least(piece, size % slices)
    return rows.withColumn("cell", cell_of("row")).select("doc.*", shard.alias("shard"), (start + place).cast("long").alias("slot"))
