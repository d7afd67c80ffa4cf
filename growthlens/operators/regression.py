"""Penalised logistic regression on categories, for any number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9
MOST_STEPS = 100


def category_effects(examples: DataFrame, features: list[str], success: str, penalty: float) -> DataFrame:
    """How each value of each feature moves the log odds of ``success``, the others held equal.

    ``success`` is a boolean column.  Every distinct value of the ``features``
    (text, null included) is an indicator; effects minimise the mean log loss
    plus ``penalty`` times their squared sum.  The intercept is free.  Returns
    ``feature, value, examples, successes, effect``; all effects are 0 if all
    examples or none succeed.

    Rows are reduced to counts per combination of values, and each Newton step
    adds up the slopes and curvatures of those counts on the executors.  Only
    sums per pair of values reach the driver, so the features must be columns
    with a limited vocabulary, such as countries or devices.
    """
    cells = examples.groupBy(*features).agg(
        F.count("*").alias("n"), F.count(F.when(F.col(success), 1)).alias("wins")).cache()
    try:
        entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), "n", "wins") for f in features])
        margins = (cells.select(F.inline(entries)).groupBy("feature", "value")
                   .agg(F.sum("n").alias("n"), F.sum("wins").alias("wins")).collect())
        effects = fitted_effects(cells, features, {(m.feature, m.value): i for i, m in enumerate(margins)}, penalty)
    finally:
        cells.unpersist()
    return examples.sparkSession.createDataFrame(
        [(m.feature, m.value, m.n, m.wins, float(e)) for m, e in zip(margins, effects)],
        "feature string, value string, examples long, successes long, effect double")


def fitted_effects(cells: DataFrame, features: list[str], index: dict[tuple[str, str | None], int],
                   penalty: float) -> np.ndarray:
    """Minimise the penalised loss over cells ``n, wins`` with Newton's method; one effect per index entry."""
    total, wins = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("wins"), F.lit(0))).first()
    size = len(index) + 1  # the last parameter is the intercept
    ridge = np.full(size, 2 * penalty)
    ridge[-1] = 0
    if not 0 < wins < total:
        return np.zeros(size - 1)
    now = np.zeros(size)
    now[-1] = np.log(wins / (total - wins))
    shared = cells.sparkSession.sparkContext.broadcast(index)

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, slope and curvature at the given parameters."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size * size + size + 1)
            for batch in batches:
                rows = [[shared.value[f, v] for v in batch.column(f).to_pylist()] for f in features]
                rows = np.array([*rows, [size - 1] * batch.num_rows]).T
                n, won = (np.asarray(batch.column(c), float) for c in ("n", "wins"))
                odds = at[rows].sum(axis=1)
                chance = 1 / (1 + np.exp(-odds))
                pairs = (rows[:, :, None] * size + rows[:, None, :]).reshape(len(rows), -1)
                weight = np.repeat(n * chance * (1 - chance), pairs.shape[1])
                sums[:size * size] += np.bincount(pairs.ravel(), weight, size * size)
                slope = np.repeat(n * chance - won, rows.shape[1])
                sums[size * size:-1] += np.bincount(rows.ravel(), slope, size)
                sums[-1] += (n * np.logaddexp(0, odds) - won * odds).sum()
            filled = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"place": filled, "value": sums[filled]})

        sums = np.zeros(size * size + size + 1)
        for row in cells.mapInArrow(run, "place long, value double").groupBy("place").agg(
                F.sum("value").alias("value")).collect():
            sums[row.place] = row.value / total
        return (sums[-1] + ridge @ at ** 2 / 2, sums[size * size:-1] + ridge * at,
                sums[:size * size].reshape(size, size) + np.diag(ridge))

    loss, slope, curve = measure(now)
    step = np.linalg.solve(curve, -slope)
    for _ in range(MOST_STEPS):
        there = measure(now + step)
        if there[0] > loss + 1e-12:  # too far
            step = step / 2
            continue
        now = now + step
        loss, slope, curve = there
        if np.abs(step).max() < TOLERANCE ** 0.5:
            break
        step = np.linalg.solve(curve, -slope)
    return now[:-1]
