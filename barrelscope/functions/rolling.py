"""Rolling statistics of many series at once.

Spark's sliding frames go through all n rows of the frame again for every row. Here Spark deals
the series out to tasks, and each adds up all frames of a series together: n steps over whole
columns. The values of a frame meet in the same order as in Spark's own, so sums and deviations equal
those of ``avg`` and ``stddev_samp``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barrelscope.session import ship_library


class Frame(NamedTuple):
    """Statistic ``kind`` (avg, stddev, min or max) of ``column`` over the trailing ``rows`` rows.

    It is null unless the frame has ``least`` values, by default ``rows``. With a ``lag``, each row gets the
    statistic of the row so many places before it. Kind ewma is the exponentially weighted mean of span ``rows``, which
    starts at the series' first row; its column is never null.
    """
    kind: str
    column: str
    rows: int
    least: int | None = None
    lag: int = 0

    @property
    def name(self) -> str:
        return f"_{self.kind}_{self.column}_{self.rows}_{self.least or self.rows}" + (f"_lag{self.lag}" if self.lag else "")


def _windows(values: np.ndarray, rows: int, fill: float) -> Iterable[np.ndarray]:
    """For each place of a frame, oldest first, the value there in the frames of all rows."""
    padded = np.concatenate([np.full(rows - 1, fill), values])
    return (padded[k:k + len(values)] for k in range(rows))


def _deviation(x: np.ndarray, known: np.ndarray, rows: int) -> np.ndarray:
    n, mean, squares = np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x))
    for value, one in zip(_windows(x, rows, 0.0), _windows(known, rows, 0.0)):
        n += one
        delta = (value - mean) * one
        step = delta / np.maximum(n, 1)
        mean += step
        squares += delta * (delta - step)
    return np.sqrt(squares / np.maximum(n - 1, 1))


def _ewma(x: np.ndarray, span: int) -> np.ndarray:
    """The mean y = (1 - a) y + a x as a running sum of x (1 - a)^-i, scaled back at every row.

    The sums start anew in blocks of rows, as the powers grow without end; each block carries on from the one before it.
    """
    keep, block = 1 - 2 / (span + 1), 20 * (span + 1)
    powers = keep ** np.arange(block)
    blocks = np.pad(x, (0, -len(x) % block)).reshape(-1, block)
    blocks, carried = (1 - keep) * powers * np.cumsum(blocks / powers, axis=1), x[0]
    for row in blocks:
        row += keep * powers * carried
        carried = row[-1]
    return blocks.ravel()[:len(x)]


def rolled(x: np.ndarray, kind: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The statistic over each row's frame and how many values the frame has; NaN is no value."""
    known = (~np.isnan(x)).astype(float)
    ends = np.concatenate([np.zeros(rows), np.cumsum(known)])
    count, filled = ends[rows:] - ends[:-rows], np.where(known > 0, x, 0.0)
    if kind == "ewma":
        return _ewma(filled, rows), count
    if kind == "stddev":
        return _deviation(filled, known, rows), np.where(count > 1, count, 0)
    if kind == "avg":
        return sum(_windows(filled, rows, 0.0), np.zeros(len(x))) / np.maximum(count, 1), count
    best, out = {"min": np.fmin, "max": np.fmax}[kind], np.full(len(x), np.nan)
    for value in _windows(x, rows, np.nan):
        out = best(out, value)
    return out, count


def _roll_group(frames: list[Frame], order: str) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table, done = table.sort_by(order), {}
        for f in frames:
            if f[:3] not in done:
                done[f[:3]] = rolled(table[f.column].to_numpy().astype(float), f.kind, f.rows)
            values, count = done[f[:3]]
            if f.lag:
                values, count = (np.concatenate([np.zeros(f.lag), a])[:len(a)] for a in (values, count))
            table = table.append_column(f.name, pa.array(values, mask=count < (f.least or f.rows)))
        return table
    return run


def add_rolling(df: DataFrame, frames: Iterable[Frame], key: str = "symbol", order: str = "date") -> DataFrame:
    """Add a column ``frame.name`` for each of ``frames`` that ``df`` lacks, over the rows of one ``key`` by ``order``."""
    new = [f for f in dict.fromkeys(frames) if f.name not in df.columns]
    if not new:
        return df
    ship_library(df.sparkSession)
    schema = StructType([*df.schema.fields, *[StructField(f.name, DoubleType()) for f in new]])
    return df.groupBy(key).applyInArrow(_roll_group(new, order), schema)
