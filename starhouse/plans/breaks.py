"""Find the weeks in which a category's sales moved to a new level.

A series of weeks is cut into stretches so that its values lie close to the mean of their stretch, while each cut has a price.  The
price follows the week-to-week noise of the series itself: a restless category needs a larger step than a calm one.  The best cuts are
found exactly, by dynamic programming.  Spark sums the sales by week; a task then cuts whole series, whose length depends on the years
covered and not on the number of sales.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 8
TIE = 1e-9


def best_cuts(x: np.ndarray, price: float, shortest: int = SHORTEST) -> list[int]:
    """Positions at which new stretches of ``x`` begin, each stretch at least ``shortest`` long.

    They minimise the squared deviations from the stretches' means plus ``price`` per cut.  Of sums within ``TIE``, fewer cuts win,
    then earlier ones.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    centred = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred * centred))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    # rest[k][i]: least cost of x[i:] with exactly k cuts.  More cuts than k can only pay while their price is below what is left.
    rest = [np.array([spread(i, np.array([n]))[0] if n - i >= shortest else np.inf for i in range(n)])]
    while (len(rest) + 1) * shortest <= n and len(rest) * price <= min(r[0] + k * price for k, r in enumerate(rest)) + TIE:
        last, level = rest[-1], np.full(n, np.inf)
        for i in range(n - (len(rest) + 1) * shortest + 1):
            ends = np.arange(i + shortest, n)
            level[i] = (spread(i, ends) + last[ends]).min()
        rest.append(level)
    totals = np.array([r[0] + k * price for k, r in enumerate(rest)])
    count = int(np.argmax(totals <= totals.min() + TIE))
    budget, start, cuts = totals.min() + TIE - count * price, 0, []
    for left in range(count - 1, -1, -1):
        ends = np.arange(start + shortest, n)
        costs = spread(start, ends)
        first = int(np.argmax(costs + rest[left][ends] <= budget + 1e-12))
        budget -= costs[first]
        start = int(ends[first])
        cuts.append(start)
    return cuts


def _breaks_of(weeks: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one category, from its weeks with sales."""
    weeks = weeks.sort_values("week")
    place = ((pd.to_datetime(weeks["week"]) - pd.Timestamp(weeks["week"].iloc[0])).dt.days // 7).to_numpy()
    sales = np.zeros(place[-1] + 1)
    sales[place] = weeks["sales"].to_numpy(dtype=float)
    x = np.log1p(np.maximum(sales, 0.0))
    price = np.log(len(x)) * float(np.mean(np.diff(x) ** 2)) if len(x) > 1 else 0.0
    cuts = best_cuts(x, price)
    levels = [part.mean() for part in np.split(sales, cuts)]
    first = pd.Timestamp(weeks["week"].iloc[0])
    starts = pd.Series([(first + pd.Timedelta(weeks=c)).date() for c in cuts], dtype=object)
    return pd.DataFrame({"category": pd.Series([weeks["category"].iloc[0]] * len(cuts), dtype=object), "week_start": starts,
                         "before": levels[:-1], "after": levels[1:]})


def sales_breaks(sales: DataFrame) -> DataFrame:
    """The breaks of each category, from its ``sales`` (``category``, ``at``, ``total``): first day, and mean weekly sales before and after.

    Weeks run from Monday to Sunday.  A category's series begins and ends with its first and last week with sales; weeks between them
    without any count as 0.
    """
    weekly = sales.where("at IS NOT NULL").groupBy("category", F.to_date(F.date_trunc("week", "at")).alias("week")).agg(
        F.sum("total").cast("double").alias("sales"))
    return weekly.groupBy("category").applyInPandas(_breaks_of, "category string, week_start date, before double, after double")
