"""Trend and seasonality forecasts for any number of monthly series, using built-in aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.timeseries import with_robust_score


def with_outlier_flag(
    df: DataFrame, keys: Sequence[str], start_month: int, outlier_threshold: float
) -> DataFrame:
    """Add ``past`` (the value, if before ``start_month``) and its outlier flag, ``wild``."""
    history_df = df.withColumn(
        "past", F.when(F.col("month") < start_month, F.col("value"))
    )
    is_outlier = F.coalesce(F.abs("score") > outlier_threshold, F.lit(False))
    return with_robust_score(history_df, keys, "past").withColumn("wild", is_outlier)


def forecast_next_year(
    df: DataFrame,
    keys: Sequence[str],
    start_month: int,
    min_months: int,
    outlier_threshold: float = 10.0,
    damping_factor: float = 0.9,
) -> DataFrame:
    """Return ``(*keys, month, actual, forecast)`` for 12 months from month number ``start_month``.

    Each series with at least ``min_months`` earlier values gets a least-squares fit with one slope
    and an intercept per calendar month. The last residual, a proxy for the business cycle, is
    carried forward and multiplied by ``damping_factor`` each month. Values with an absolute robust
    score above ``outlier_threshold`` are treated as data errors and excluded from the fit.
    """
    month, past_value = F.col("month"), F.col("past")
    flagged_df = with_outlier_flag(
        df.filter(month < start_month + 12), keys, start_month, outlier_threshold
    )
    y = F.when(~F.col("wild"), past_value)
    x = F.when(y.isNotNull(), month)
    seasonal_stats_df = flagged_df.groupBy(*keys, (month % 12).alias("season")).agg(
        F.count(past_value).alias("history"),
        F.struct(
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.max(F.when(month >= start_month, F.col("value"))).alias("actual"),
        ).alias("centre"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.max(x).alias("last_x"),
        F.max_by(y, x).alias("last_y"),
    )
    models_df = seasonal_stats_df.groupBy(*keys).agg(
        F.sum("history").alias("history"),
        F.coalesce(F.try_divide(F.sum("sxy"), F.sum("sxx")), F.lit(0)).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("season", "centre"))).alias(
            "centres"
        ),
        F.struct(F.avg("centre.x").alias("x"), F.avg("centre.y").alias("y")).alias(
            "overall"
        ),
        F.max("last_x").alias("last_x"),
        F.max_by("last_y", "last_x").alias("last_y"),
    )
    last_residual = F.col("last_y") - _fitted_value(F.col("last_x"))
    decay = F.pow(F.lit(damping_factor), month - F.col("last_x"))
    return (
        models_df.filter(F.col("history") >= min_months)
        .withColumn(
            "month", F.explode(F.sequence(F.lit(start_month), F.lit(start_month + 11)))
        )
        .select(
            *keys,
            month,
            F.try_element_at("centres", month % 12)["actual"].alias("actual"),
            (_fitted_value(month) + last_residual * decay).alias("forecast"),
        )
    )


def _fitted_value(month: Column) -> Column:
    """Return the fitted value at ``month``, using the overall level for unseen calendar months."""
    centroids = F.try_element_at("centres", month % 12), F.col("overall")
    return F.coalesce(
        *(
            centroid["y"] + F.col("slope") * (month - centroid["x"])
            for centroid in centroids
        )
    )
