"""Forecast each movie's December rating count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from cinetally.functions.dates import is_valid_timestamp, utc_date
from cinetally.functions.ratings import has_movie
from cinetally.storage.scratch import materialize

# The median monthly count distinguishes steady activity from a one-day campaign spike.
_FEATURES = ("november_ratings", "october_ratings", "earlier_ratings", "median_month")


def forecast_december_ratings(ratings: DataFrame, year: int) -> DataFrame:
    """Return the ``forecast`` and actual December count for each movie rated from January to November of ``year``.

    A linear model predicts December from the first eleven months and is trained on prior years only.
    Without prior years, the forecast falls back to November's count.
    """
    day = utc_date()
    monthly_counts = (
        ratings.filter(has_movie() & is_valid_timestamp())
        .select("movie_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .filter(col("year") <= year)
        .groupBy("movie_id", "year")
        .agg(
            *(expr(f"count_if(month = {month}) AS m{month}") for month in range(1, 13))
        )
    )
    month_columns = [f"m{month}" for month in range(1, 12)]
    yearly_features = materialize(
        monthly_counts.selectExpr(
            "movie_id",
            "year",
            "m12 AS december_ratings",
            "m11 AS november_ratings",
            "m10 AS october_ratings",
            f"{' + '.join(month_columns[:9])} AS earlier_ratings",
            f"sort_array(array({', '.join(month_columns)}))[5] AS median_month",
            f"{' + '.join(month_columns)} AS so_far",
        ).filter("so_far > 0")
    )
    weights = _fit_weighted_least_squares(yearly_features.filter(col("year") < year))
    forecast = sum(weight * col(feature) for feature, weight in weights.items())
    return yearly_features.filter(col("year") == year).select(
        "movie_id",
        "november_ratings",
        "december_ratings",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def _fit_weighted_least_squares(history: DataFrame) -> dict[str, float]:
    """Fit weighted least squares by solving the normal equations, aggregated into a single row.

    A count's variance is proportional to its size, so each row is weighted by ``1 / so_far``. This keeps
    the most rated movie from dominating the fit, and makes the fitted values sum to the actual total.
    """
    products = [
        f"sum({row} / so_far * {column})"
        for row in _FEATURES
        for column in (*_FEATURES, "december_ratings")
    ]
    totals = history.selectExpr(*products).first()
    if totals[0] is None:
        return {"november_ratings": 1.0}
    equations = np.array(totals).reshape(len(_FEATURES), -1)
    return dict(
        zip(
            _FEATURES,
            np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-10)[
                0
            ].tolist(),
        )
    )
