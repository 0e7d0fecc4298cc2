"""Demand history and 30-day demand forecasts per item version.

The history is fulfilled units per item version and UTC day, aggregated with
partial (map-side) sums so a hot item never concentrates raw rows in one
task. Three models share one output contract ``(product_sk, forecast_date,
predicted_sales_qty)``, clipped at 0 and rounded half to even:

* ``linear_weekly``: least-squares straight trend plus one level per weekday,
  solved in closed form from per-weekday sums: pure aggregates and no Python.
* ``changepoint``: piecewise-linear trend whose slope may change at up to 25
  points in the first 80% of history (L1-penalised), plus weekday levels.
* ``trend_seasonal``: the same trend with a weekly Fourier series of order 3
  and Gaussian priors on the seasonal terms, as in Taylor and Letham,
  "Forecasting at Scale" (2018), with yearly and daily terms off.

The two penalised models run per item with ``applyInPandas``. A group is one
item's daily series, so its size is bounded by the number of days of
history, never by the number of raw sales rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ship_code

HORIZON_DAYS = 30
WEEKLY_MIN_DAYS = 14

FORECAST_SCHEMA = "product_sk string, forecast_date date, predicted_sales_qty double"


# ----------------------------------------------------------------------------- history


def sales_by_day(fact_sales: DataFrame) -> DataFrame:
    """Fulfilled units per warehouse, item version and UTC day; NULLs are groups of their own."""
    day = F.date_trunc("day", "order_timestamp").alias("order_timestamp")
    return fact_sales.groupBy("warehouse_id", "product_sk", day).agg(F.sum("fulfilled_qty").alias("fulfilled_qty"))


def daily_demand(fact_sales: DataFrame) -> DataFrame:
    """Fulfilled units per item version and UTC day; NULL days dropped, NULL versions kept as a group."""
    return (
        fact_sales.where(F.col("order_timestamp").isNotNull())
        .groupBy("product_sk", F.to_date("order_timestamp").alias("sale_date"))
        .agg(F.sum("fulfilled_qty").cast("long").alias("units"))
    )


def fill_daily_gaps(demand: DataFrame) -> DataFrame:
    """Zero-fill each version's series from its first to its own last sale day.

    Versions spanning fewer than two days are dropped; series are not extended
    to a common end. NULL versions are excluded.
    """
    known = demand.where(F.col("product_sk").isNotNull())
    grid = (
        known.groupBy("product_sk")
        .agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
        .where(F.col("last_day") > F.col("first_day"))
        .select("product_sk", F.explode(F.sequence("first_day", "last_day")).alias("sale_date"))
    )
    return grid.join(known, ["product_sk", "sale_date"], "left").select(
        "product_sk", "sale_date", F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units")
    )


def forecast_calendar(demand: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The shared horizon: ``horizon`` days after the last sale day of any version (NULL versions included)."""
    return (
        demand.agg(F.max("sale_date").alias("last_day"))
        .select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day_number"), "last_day")
        .select(
            F.date_add("last_day", F.col("day_number")).alias("forecast_date"),
            F.col("day_number").cast("long").alias("horizon_day"),
        )
    )


def horizon_start(calendar: DataFrame):
    """First forecast day as a scalar subquery column."""
    return calendar.select(F.min("forecast_date")).scalar()


def finalize(yhat) -> "F.Column":
    """Round to 6 places (so float noise cannot flip a half), clip at 0, round half to even."""
    return F.bround(F.greatest(F.round(yhat, 6), F.lit(0.0)), 0)


# ----------------------------------------------------------------------------- linear_weekly (native)


def linear_weekly(
    history: DataFrame,
    calendar: DataFrame,
    horizon: int = HORIZON_DAYS,
    weekly_min_days: int = WEEKLY_MIN_DAYS,
) -> DataFrame:
    """Least squares ``y = a_w + b*t`` per version, one level per weekday (pooled under 14 days).

    With centred sums per weekday group ``w``: ``b = sum(Sxy_w) / sum(Sxx_w)`` and
    ``yhat(t) = mean_y[w] + b * (t - mean_t[w])``. ``t`` counts days from the
    first forecast day, so sums stay small and exact in 64-bit integers.
    """
    return _weekly_lines(history.withColumn("start", horizon_start(calendar)), horizon, weekly_min_days)


def _weekly_lines(history: DataFrame, horizon: int, weekly_min_days: int) -> DataFrame:
    """The forecast of ``horizon`` days from each version's own ``start``, which all its rows carry."""
    dec = "decimal(38,0)"
    h = history.select(
        "product_sk",
        "start",
        F.dayofweek("sale_date").alias("weekday"),
        F.datediff("sale_date", "start").cast("long").alias("t"),
        F.col("units").cast("long").alias("y"),
    )
    by_day = h.groupBy("product_sk", "start", "weekday").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t").cast(dec) * F.col("y").cast(dec)).alias("sty"),
    )
    n, st, sy = F.col("n").cast(dec), F.col("st").cast(dec), F.col("sy").cast(dec)
    stt, sty = F.col("stt").cast(dec), F.col("sty")
    per_product = by_day.groupBy("product_sk", "start").agg(
        F.sum("n").alias("N"),
        F.sum("st").alias("ST"),
        F.sum("sy").alias("SY"),
        F.sum("stt").alias("STT"),
        F.sum("sty").alias("STY"),
        F.sum(((n * stt - st * st) / n).cast("double")).alias("sxx_within"),
        F.sum(((n * sty - st * sy) / n).cast("double")).alias("sxy_within"),
        F.map_from_entries(
            F.collect_list(F.struct("weekday", F.struct((F.col("st") / F.col("n")).alias("mt"),
                                                          (F.col("sy") / F.col("n")).alias("my"))))
        ).alias("levels"),
    )
    N = F.col("N").cast(dec)
    pooled_sxx = ((N * F.col("STT").cast(dec) - F.col("ST").cast(dec) * F.col("ST").cast(dec)) / N).cast("double")
    pooled_sxy = ((N * F.col("STY") - F.col("ST").cast(dec) * F.col("SY").cast(dec)) / N).cast("double")
    weekly = F.col("N") >= weekly_min_days
    fitted = per_product.select(
        "product_sk",
        "start",
        weekly.alias("weekly"),
        F.when(weekly, F.col("sxy_within") / F.col("sxx_within"))
        .otherwise(pooled_sxy / pooled_sxx)
        .alias("slope"),
        (F.col("ST") / F.col("N")).alias("pooled_mt"),
        (F.col("SY") / F.col("N")).alias("pooled_my"),
        "levels",
    )
    days = fitted.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("t")
    ).withColumn("forecast_date", F.date_add("start", F.col("t")))
    level = F.element_at(F.col("levels"), F.dayofweek("forecast_date"))
    mt = F.when(F.col("weekly"), level["mt"]).otherwise(F.col("pooled_mt"))
    my = F.when(F.col("weekly"), level["my"]).otherwise(F.col("pooled_my"))
    yhat = my + F.col("slope") * (F.col("t") - mt)
    return days.select("product_sk", "forecast_date", finalize(yhat).alias("predicted_sales_qty"))


def holdout_accuracy(
    history: DataFrame, holdout_days: int = 28, weekly_min_days: int = WEEKLY_MIN_DAYS
) -> DataFrame:
    """How well the linear weekly forecast meets each version's own last days, had it not seen them.

    Compares with a baseline: the mean of the last ``holdout_days`` days before.
    Versions with fewer than two earlier days have no row. Relative errors are
    NULL where nothing was sold.
    """
    whole = Window.partitionBy("product_sk")  # one row per day, so no more than the days of history
    rows = history.withColumn("start", F.date_sub(F.max("sale_date").over(whole), holdout_days - 1))
    earlier = F.col("sale_date") < F.col("start")
    rows = rows.withColumn("train_days", F.count_if(earlier).over(whole)).where("train_days >= 2")
    training = rows.where(earlier)
    forecast = _weekly_lines(training, holdout_days, weekly_min_days).withColumnRenamed("forecast_date", "sale_date")
    recent = training.where(F.datediff("start", "sale_date") <= holdout_days)
    baseline = recent.groupBy("product_sk").agg(F.avg("units").alias("baseline"))
    held = rows.where(~earlier).join(forecast, ["product_sk", "sale_date"]).join(baseline, "product_sk")

    units, sold = F.col("units"), F.sum("units")
    error = F.abs(units - F.col("predicted_sales_qty"))
    return held.groupBy("product_sk", "train_days").agg(
        sold.alias("actual_units"),
        F.sum("predicted_sales_qty").alias("forecast_units"),
        F.avg(error).alias("mae"),
        F.when(sold > 0, F.sum(error) / sold).alias("wape"),
        F.avg(F.when(units > 0, error / units)).alias("mape"),
        F.when(sold > 0, F.sum(F.abs(units - F.col("baseline"))) / sold).alias("baseline_wape"),
    )


# ----------------------------------------------------------------------------- penalised models (grouped pandas)


def _changepoint_design(t: np.ndarray, n_changepoints: int, fraction: float) -> tuple[np.ndarray, np.ndarray]:
    """Hinge columns ``max(0, t - s_j)`` at candidate points spread over the first ``fraction`` of history."""
    n = len(t)
    usable = int(np.floor(n * fraction))
    k = min(n_changepoints, max(usable - 1, 0))
    if k <= 0:
        return np.zeros((0,)), np.zeros((n, 0))
    idx = np.linspace(0, usable - 1, k + 1).round().astype(int)[1:]
    points = t[idx]
    return points, np.maximum(0.0, t[:, None] - points[None, :])


def _weekly_fourier(day_number: np.ndarray, order: int = 3) -> np.ndarray:
    x = 2.0 * np.pi * day_number[:, None] * np.arange(1, order + 1)[None, :] / 7.0
    return np.hstack([np.sin(x), np.cos(x)])


def _weekday_dummies(day_number: np.ndarray) -> np.ndarray:
    return np.eye(7)[np.mod(day_number, 7).astype(int)]


def _fit_penalised(X: np.ndarray, y: np.ndarray, l1: np.ndarray, l2: np.ndarray, iters: int = 200) -> np.ndarray:
    """Minimise ``0.5*|y - Xw|^2 + sum(l1*|w|) + 0.5*sum(l2*w^2)`` by iteratively reweighted ridge.

    Each step solves ``(X'X + diag(l2 + l1/|w|)) w = X'y``, the quadratic
    majoriser of the L1 term at the current ``w``; it only needs the Gram
    matrix, so a step costs O(p^3) for p columns whatever the series length.
    """
    p = X.shape[1]
    if p == 0:
        return np.zeros(0)
    gram = X.T @ X
    xty = X.T @ y
    base = gram + np.diag(l2) + 1e-10 * np.eye(p)
    w = np.linalg.solve(base + np.diag(l1), xty)
    for _ in range(iters):
        weights = l1 / np.maximum(np.abs(w), 1e-9)
        w_next = np.linalg.solve(base + np.diag(weights), xty)
        if np.max(np.abs(w_next - w)) < 1e-10 * (1.0 + np.max(np.abs(w_next))):
            w = w_next
            break
        w = w_next
    return np.where(np.abs(w) < 1e-7, 0.0, w) * (l1 > 0) + w * (l1 == 0)


def fit_and_forecast(
    days: np.ndarray,
    units: np.ndarray,
    future_days: np.ndarray,
    seasonality: str = "fourier",
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior_scale: float = 0.05,
    seasonality_prior_scale: float = 10.0,
) -> np.ndarray:
    """Fit a changepoint trend plus weekly terms to one daily series and predict ``future_days``.

    ``days`` are integer day numbers (e.g. days since the epoch). Time is
    scaled to [0, 1] over the history and units by their largest absolute
    value; slope changes get an L1 penalty ``sigma^2 / changepoint_prior_scale``
    (a Laplace prior) and seasonal terms a ridge penalty from their prior scale.
    """
    days = days.astype(float)
    y = units.astype(float)
    d0, span = days.min(), max(days.max() - days.min(), 1.0)
    scale = max(np.abs(y).max(), 1.0)
    ys = y / scale
    t = (days - d0) / span
    tf = (future_days.astype(float) - d0) / span
    points, hinge = _changepoint_design(t, n_changepoints, changepoint_range)
    hinge_f = np.maximum(0.0, tf[:, None] - points[None, :]) if len(points) else np.zeros((len(tf), 0))
    if seasonality == "fourier":
        season, season_f = _weekly_fourier(days), _weekly_fourier(future_days.astype(float))
        base, base_f = np.column_stack([np.ones_like(t), t]), np.column_stack([np.ones_like(tf), tf])
    else:
        season, season_f = _weekday_dummies(days), _weekday_dummies(future_days.astype(float))
        base, base_f = t[:, None], tf[:, None]
    X = np.hstack([base, hinge, season])
    Xf = np.hstack([base_f, hinge_f, season_f])
    # Noise level from an unpenalised fit of trend and season, used to weigh the priors.
    X0 = np.hstack([base, season])
    resid = ys - X0 @ np.linalg.lstsq(X0, ys, rcond=None)[0]
    sigma2 = max(float(np.mean(resid**2)), 1e-6)
    nb, nh, ns = base.shape[1], hinge.shape[1], season.shape[1]
    l1 = np.concatenate([np.zeros(nb), np.full(nh, sigma2 / changepoint_prior_scale), np.zeros(ns)])
    season_l2 = sigma2 / seasonality_prior_scale**2 if seasonality == "fourier" else 0.0
    l2 = np.concatenate([np.full(nb, sigma2 / 25.0), np.zeros(nh), np.full(ns, season_l2)])
    w = _fit_penalised(X, ys, l1, l2)
    return (Xf @ w) * scale


def _grouped_forecaster(seasonality: str, horizon: int):
    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        start = int(pdf["horizon_start_day"].iloc[0])
        future = np.arange(start, start + horizon)
        yhat = fit_and_forecast(pdf["day"].to_numpy(), pdf["units"].to_numpy(), future, seasonality)
        pred = np.round(np.maximum(np.round(yhat, 6), 0.0))
        return pd.DataFrame(
            {
                "product_sk": pdf["product_sk"].iloc[0],
                "forecast_date": pd.to_datetime(future, unit="D").date,
                "predicted_sales_qty": pred.astype(float),
            }
        )

    return forecast_group


def penalised_forecast(
    history: DataFrame, calendar: DataFrame, seasonality: str = "fourier", horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Per-version changepoint model run as one grouped pandas job (one shuffle by version)."""
    ship_code(history.sparkSession)
    start = horizon_start(calendar)
    prepared = history.select(
        "product_sk",
        F.unix_date("sale_date").cast("long").alias("day"),
        F.col("units").cast("double").alias("units"),
        F.unix_date(start).cast("long").alias("horizon_start_day"),
    )
    return prepared.groupBy("product_sk").applyInPandas(
        _grouped_forecaster(seasonality, horizon), schema=FORECAST_SCHEMA
    )


MODELS = {
    "linear_weekly": lambda history, calendar: linear_weekly(history, calendar),
    "changepoint": lambda history, calendar: penalised_forecast(history, calendar, "weekday"),
    "trend_seasonal": lambda history, calendar: penalised_forecast(history, calendar, "fourier"),
}


def forecast_demand(fact_sales: DataFrame, model: str = "linear_weekly") -> DataFrame:
    """History, horizon and a model in one call: 30 days of units per item version."""
    demand = daily_demand(fact_sales)
    return MODELS[model](fill_daily_gaps(demand), forecast_calendar(demand))
