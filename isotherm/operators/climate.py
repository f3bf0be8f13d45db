"""Climate statistics over a panel of monthly readings.

Every function aggregates before anything is joined or windowed: windows are
only ever partitioned by an entity over per-month rows, whose number is
bounded by the calendar (about 3,300 months since 1743), never by the raw
row count of a hot entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import in_reference_period, is_usable, month_index

# The climatological reference period: 1951-01 to 1980-12 inclusive.
REFERENCE_FIRST_YEAR = 1951
REFERENCE_LAST_YEAR = 1980


def usable(panel: DataFrame, measure: str = "avg_temp") -> DataFrame:
    """Rows whose reading is neither NULL nor NaN."""
    return panel.where(is_usable(measure))


def climatology(panel: DataFrame, entity: str = "country", measure: str = "avg_temp",
                first_year: int = REFERENCE_FIRST_YEAR, last_year: int = REFERENCE_LAST_YEAR) -> DataFrame:
    """Per (entity, calendar month): n and the mean reading over the reference
    period. The period filter sits on ``dt`` itself so it reaches the scan."""
    rows = usable(panel, measure).where(in_reference_period("dt", first_year, last_year))
    return rows.groupBy(entity, F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(measure).alias("climatology"))


def monthly_values(panel: DataFrame, entity: str = "country", measure: str = "avg_temp",
                   how: str = "mean") -> DataFrame:
    """One value per (entity, dt) from its usable readings: their mean or max."""
    agg = F.avg(measure) if how == "mean" else F.max(measure)
    return usable(panel, measure).groupBy(entity, "dt").agg(agg.alias("value"))


def yearly_means(panel: DataFrame, entity: str = "country", measure: str = "avg_temp") -> DataFrame:
    """Per (entity, year): n usable readings and their mean."""
    return usable(panel, measure).groupBy(entity, F.year("dt").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(measure).alias("mean_temp"))


def seasonal_trend(panel: DataFrame, entity: str = "country", measure: str = "avg_temp",
                   since_year: int = 1900) -> DataFrame:
    """Least-squares fit of ``reading = a + b*t + s(month)`` per entity, with
    t = year - since_year + (month - 1) / 12 and the twelve offsets summing to zero.

    The model equals twelve monthly intercepts c_m with a common slope, whose
    exact solution needs only per-(entity, month) moments:
    b = sum Sxy_m / sum Sxx_m, c_m = mean_y_m - b * mean_t_m, a = mean(c_m),
    s_m = c_m - a, and the residual sum of squares is
    sum (Syy_m - 2 b Sxy_m + b^2 Sxx_m). Entities lacking a calendar month,
    or with one reading per month (no identifiable slope), are left out.
    Output: entity, n, intercept, slope_per_century, month_effects
    (January..December), residual_std.
    """
    t = (F.year("dt") - since_year) + (F.month("dt") - 1) / 12.0
    rows = usable(panel, measure).where(F.col("dt") >= F.lit(f"{since_year}-01-01").cast("date"))
    per_month = rows.select(entity, F.month("dt").alias("month"), t.alias("t"),
                            F.col(measure).alias("y")).groupBy(entity, "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"), F.avg("y").alias("my"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("sxx"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("sxy"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("syy"),
    )
    # A zero pooled time variance (one reading per calendar month) leaves the
    # slope unidentifiable; such entities are left out like incomplete ones.
    slope = per_month.groupBy(entity).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("n").alias("n"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("b"),
    ).where((F.col("months") == 12) & F.col("b").isNotNull())
    joined = per_month.join(slope.select(entity, "b"), entity)
    fitted = joined.groupBy(entity).agg(
        F.first("b").alias("b"),
        F.sum("n").alias("n"),
        F.avg(F.col("my") - F.col("b") * F.col("mt")).alias("a"),
        F.sort_array(F.collect_list(F.struct(
            "month", (F.col("my") - F.col("b") * F.col("mt")).alias("c")))).alias("cs"),
        F.sum(F.col("syy") - 2 * F.col("b") * F.col("sxy")
              + F.col("b") * F.col("b") * F.col("sxx")).alias("ssr"),
    )
    return fitted.select(
        entity, "n",
        F.col("a").alias("intercept"),
        (F.col("b") * 100).alias("slope_per_century"),
        F.transform("cs", lambda s: s["c"] - F.col("a")).alias("month_effects"),
        F.sqrt(F.greatest(F.col("ssr"), F.lit(0.0)) / F.col("n")).alias("residual_std"),
    )


def cold_streaks(panel: DataFrame, entity: str = "country", measure: str = "avg_temp") -> DataFrame:
    """Longest run of consecutive calendar months colder than the entity's
    reference-period normal for the month; ties to the later start.

    Gaps-and-islands: among cold months, ``month_index - row_number`` is
    constant within a run of consecutive months, so runs are groups.
    """
    values = monthly_values(panel, entity, measure)
    normals = climatology(panel, entity, measure).select(entity, "month", "climatology")
    cold = (values.join(normals, (values[entity] == normals[entity])
                        & (F.month(values["dt"]) == normals["month"]))
            .where(F.col("value") < F.col("climatology"))
            .select(values[entity].alias(entity), "dt"))
    w = Window.partitionBy(entity).orderBy("dt")
    runs = cold.withColumn("run", month_index("dt") - F.row_number().over(w))
    streaks = runs.groupBy(entity, "run").agg(
        F.min("dt").alias("start_dt"), F.max("dt").alias("end_dt"),
        F.count(F.lit(1)).cast("int").alias("months"))
    best = streaks.groupBy(entity).agg(
        F.max(F.struct("months", "start_dt", "end_dt")).alias("b"))
    return best.select(entity, "b.start_dt", "b.end_dt", "b.months")


def month_gaps(present: DataFrame, entity: str = "country") -> DataFrame:
    """For distinct (entity, dt) rows, each run of absent months between two
    present ones: entity, prev_dt, next_dt (both present), with at least one
    month missing between them. Windows see one row per present month."""
    w = Window.partitionBy(entity).orderBy("dt")
    return (present.withColumn("next_dt", F.lead("dt").over(w))
            .where(F.col("next_dt") > F.add_months("dt", 1))
            .select(entity, F.col("dt").alias("prev_dt"), "next_dt"))


def months_between_exclusive(prev_dt: str, next_dt: str):
    """Array of first-of-month dates strictly between two month dates."""
    return F.sequence(F.add_months(F.col(prev_dt), 1), F.add_months(F.col(next_dt), -1),
                      F.expr("INTERVAL 1 MONTH"))


def interpolate_gaps(panel: DataFrame, entity: str = "country", measure: str = "avg_temp") -> DataFrame:
    """Linear interpolation, in month count, for every month without a usable
    value strictly between an entity's first and last valued months."""
    values = monthly_values(panel, entity, measure)
    w = Window.partitionBy(entity).orderBy("dt")
    pairs = (values.withColumn("next_dt", F.lead("dt").over(w))
             .withColumn("next_value", F.lead("value").over(w))
             .where(F.col("next_dt") > F.add_months("dt", 1)))
    filled = pairs.select(
        entity, F.col("dt").alias("prev_dt"), F.col("value").alias("prev_value"), "next_dt",
        "next_value", F.explode(months_between_exclusive("dt", "next_dt")).alias("fill_dt"))
    span = month_index("next_dt") - month_index("prev_dt")
    step = month_index("fill_dt") - month_index("prev_dt")
    return filled.select(
        entity, F.col("fill_dt").alias("dt"),
        (F.col("prev_value") + (F.col("next_value") - F.col("prev_value")) * step / span)
        .alias("filled_temp"))
