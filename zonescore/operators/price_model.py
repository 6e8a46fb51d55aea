"""Explain unit prices by zone, area, status and transaction type.

Ordinary least squares with a constant per zone. There may be any number of
zones, so their constants never enter the equations: subtracting each zone's
means leaves the same solution for the rest. What remains, sums of products of
a few columns, is added up in one pass, solved at once, and solved again for
what rounding left over.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.session import staged

# Workers get this module's functions with each task, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most different statuses and transaction types together; the equations are that wide.
MOST_LEVELS = 500
#: Combinations of columns below this share of the largest one count as undetermined.
SMALLEST = 1e-11

_KINDS = ("property_status", "transaction_type")
_log = logging.getLogger(__name__)


def _within_zones(width: int):
    """Sums of products of the columns about their zone's means: log area, one column per level, log price."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper, means = np.zeros((width, width)), np.zeros((width, width))
        for batch in batches:
            cells = batch.column("cells")
            zone = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
            c = {f.name: cells.flatten().field(i).to_numpy() for i, f in enumerate(cells.type.value_type)}
            area, one, two, price = np.zeros_like(zone), c["level0"] + 1, c["level1"] + 1, np.full_like(zone, width - 1)
            sums = [(area, c["area"]), (one, c["n"]), (two, c["n"]), (price, c["price"])]
            for low in range(0, len(cells), 1024):
                mine = (zone >= low) & (zone < low + 1024)
                own, count = zone[mine] - low, min(1024, len(cells) - low)
                total = np.zeros((count, width))
                for column, value in sums:
                    np.add.at(total, (own, column[mine]), value[mine])
                means += total.T @ (total / np.bincount(own, c["n"][mine], count)[:, None])
            products = [(area, area, "area2"), (area, one, "area"), (area, two, "area"), (area, price, "area_price")]
            products += [(one, one, "n"), (one, two, "n"), (one, price, "price"), (two, two, "n"), (two, price, "price")]
            for i, j, value in products:
                np.add.at(upper, (i, j), c[value])
        found = upper + np.triu(upper, 1).T - means
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(found.ravel())], names=["at", "value"])

    return add


def _solved(rows: DataFrame, price: Column, width: int) -> np.ndarray:
    """The least-squares coefficients of area and levels for ``price``."""
    area, n = F.col("log_area"), F.count(F.lit(1)).cast("double")
    sums = {"n": n, "area": F.sum(area), "area2": F.sum(area * area), "price": F.sum(price), "area_price": F.sum(area * price)}
    cells = rows.groupBy("city", "zone", "level0", "level1").agg(*[v.alias(k) for k, v in sums.items()])
    # A zone has at most one cell per pair of levels.
    zones = cells.groupBy("city", "zone").agg(F.collect_list(F.struct("level0", "level1", *sums)).alias("cells"))
    added = zones.select("cells").mapInArrow(_within_zones(width), "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros(width * width)
    for at, value in added.collect():
        total[at] = value
    total = total.reshape(width, width)
    return np.linalg.pinv(total[:-1, :-1], rcond=SMALLEST, hermitian=True) @ total[:-1, -1]


def explained_prices(listings: DataFrame) -> tuple[DataFrame, list[tuple[str, str | None, float]]]:
    """Listings with the unit price expected of them, and the fitted (column, value, coefficient) rows.

    Prices are explained as logarithms. Of one column's coefficients only the
    differences count, since zones have constants too. Listings without a
    positive price are left out; null zones, statuses and types are values like
    any other.
    """
    kept = ["source_url", "city", "zone", "area_sqft", *_KINDS, "price_psf_current"]
    rows = listings.filter(F.col("price_psf_current") > 0).select(*kept)
    # At most one value more than allowed comes back.
    found = [r[0] for r in rows.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("level")) for k in _KINDS]))).distinct().limit(MOST_LEVELS + 1).collect()]
    if len(found) > MOST_LEVELS:
        raise ValueError(f"more than {MOST_LEVELS} statuses and transaction types")
    levels = sorted(((r["kind"], r["level"]) for r in found), key=lambda x: (x[0], x[1] is None, x[1]))
    number = lambda kind: F.coalesce(*[F.when(F.col(kind).eqNullSafe(F.lit(v)), F.lit(i)) for i, (k, v) in enumerate(levels) if k == kind], F.lit(0))
    rows = staged(
        rows.withColumns(
            {"log_price": F.ln("price_psf_current"), "log_area": F.ln("area_sqft"), "level0": number(_KINDS[0]), "level1": number(_KINDS[1])}
        )
    )
    width = len(levels) + 2

    def explained(by: np.ndarray) -> Column:
        of_level = F.array(*[F.lit(float(x)) for x in by[1:]])
        return F.lit(float(by[0])) * F.col("log_area") + F.get(of_level, F.col("level0")) + F.get(of_level, F.col("level1"))

    if not levels:
        none = F.lit(None).cast("double")
        return rows.select(*kept, none.alias("expected_psf"), none.alias("premium")), []
    by = _solved(rows, F.col("log_price"), width)
    by = by + _solved(rows, F.col("log_price") - explained(by), width)
    report = [("log_area", None, float(by[0])), *[(k, v, float(x)) for (k, v), x in zip(levels, by[1:])]]
    for column, value, coefficient in report:
        _log.info("price model: %s %s %.6f", column, value or "", coefficient)
    rows = rows.withColumn("explained", explained(by))
    zones = rows.groupBy(F.col("city").alias("of_city"), F.col("zone").alias("of_zone")).agg(F.avg(F.col("log_price") - F.col("explained")).alias("constant"))
    rows = rows.join(zones, F.col("city").eqNullSafe(F.col("of_city")) & F.col("zone").eqNullSafe(F.col("of_zone")))
    fitted = F.col("constant") + F.col("explained")
    # Adding zero turns a negative zero into a plain one.
    premium = F.round(F.exp(F.col("log_price") - fitted) - 1, 9) + F.lit(0.0)
    return rows.select(*kept, F.exp(fitted).alias("expected_psf"), premium.alias("premium")), report
