"""Months in which a price level shifts for good.

A zone's series holds at most one value per month, so it is small however many
listings the zone has. Series are cut one by one where that explains most.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers get this module's functions with each task, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest values of a stretch, and the price of a break in units of the series' noise.
SHORTEST, PENALTY = 3, 3.0
#: Costs closer than this share of the total count as equal.
EQUAL = 1e-11


def best_cuts(values: Sequence[float]) -> list[int]:
    """Where to cut a series into level stretches: the first place of each new one.

    The cuts minimise squared differences from each stretch's mean, plus a
    penalty per cut that grows with the differences between neighbours. Of
    equally good ones, the fewest and then the earliest are taken.
    """
    y = np.asarray(values, float)
    n = len(y)
    if n < 2 * SHORTEST or y.min() == y.max():
        return []
    y = y - y.mean()
    penalty = PENALTY * float(np.mean(np.diff(y) ** 2)) / 2 * math.log(n)
    total, square = np.concatenate(([0], np.cumsum(y))), np.concatenate(([0], np.cumsum(y * y)))
    equal = EQUAL * square[-1]
    # The best way to cut the first values, for each number of them.
    best: list[tuple[float, int, list[int]] | None] = [(-penalty, -1, [])] + [None] * n
    for end in range(SHORTEST, n + 1):
        for start in range(0, end - SHORTEST + 1):
            if best[start] is None:
                continue
            cost, cuts, places = best[start]
            cost += penalty + square[end] - square[start] - (total[end] - total[start]) ** 2 / (end - start)
            found = (cost, cuts + 1, places + [start] if start else places)
            known = best[end]
            if known is None or cost < known[0] - equal or (cost <= known[0] + equal and found[1:] < known[1:]):
                best[end] = found
    return best[n][2]


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for series, values in enumerate(batch.column("levels").to_pylist()):
            cuts = best_cuts(values)
            bounds = [0, *cuts, len(values)]
            means = [float(np.mean(values[a:b])) for a, b in zip(bounds, bounds[1:])] if cuts else []
            rows += [(series, cut, before, after) for cut, before, after in zip(cuts, means, means[1:])]
        series, cut, before, after = zip(*rows) if rows else ((), (), (), ())
        own = batch.select(["city", "zone", "months"]).take(pa.array(series, pa.int64()))
        months = pa.array([m[c] for m, c in zip(own.column("months").to_pylist(), cut)], pa.date32())
        columns = [own.column("city"), own.column("zone"), months, pa.array(before, pa.float64()), pa.array(after, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["city", "zone", "month", "before", "after"])


def price_breaks(medians: DataFrame) -> DataFrame:
    """The months of ``medians`` (city, zone, month, median_psf) in which a zone's price level shifted, and by how much."""
    point = F.struct("month", F.ln("median_psf").alias("level"))
    series = medians.groupBy("city", "zone").agg(F.sort_array(F.collect_list(point)).alias("points"))
    series = series.select("city", "zone", F.col("points.month").alias("months"), F.col("points.level").alias("levels"))
    found = series.mapInArrow(_breaks, "city string, zone string, month date, before double, after double")
    return found.select(
        "city",
        "zone",
        "month",
        F.exp("before").alias("level_before"),
        F.exp("after").alias("level_after"),
        (F.exp(F.col("after") - F.col("before")) - 1).alias("shift"),
    )
