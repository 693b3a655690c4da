"""Customer segments and demand forecasts.

Segments come from Spark MLlib's k-means over per-customer features, which is
distributed: each iteration aggregates partial sums per partition. The demand
forecast is a per-category linear trend times a month-of-year seasonal index,
fitted in closed form with grouped sums, so it is a handful of aggregations
whatever the size of the sales history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_REPORT_DATE
from strata.functions.cleanse import month_start, whole_years
from strata.plans import lines
from strata.plans.customers import best_demographics, order_summary_by_customer
from strata.plans.gold import SilverFrames

FEATURES = ("recency_days", "log_frequency", "log_monetary", "age")


def customer_features(s: SilverFrames, as_of_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Per buying customer: recency, frequency, revenue and age (NULL when unknown)."""
    summary = order_summary_by_customer(s.sales).filter(F.col("last_order_date").isNotNull())
    ages = best_demographics(s.customers, s.demographics).select(
        F.col("cst_id").alias("sls_cust_id"),
        whole_years(F.col("bdate"), F.lit(as_of_date).cast("date")).alias("age"))
    return summary.join(ages, "sls_cust_id", "left").select(
        "sls_cust_id",
        F.datediff(F.lit(as_of_date).cast("date"), "last_order_date").cast("double").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce("sales_amount", F.lit(0)).alias("monetary"),
        F.col("age").cast("double").alias("age"),
        F.log1p(F.col("orders").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.coalesce("sales_amount", F.lit(0)), F.lit(0)).cast("double")).alias("log_monetary"),
    )


def segment_customers(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each customer to one of k behavioural segments (standardised features, missing ages imputed)."""
    pipeline = Pipeline(stages=[
        Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="median"),
        VectorAssembler(inputCols=["recency_days", "log_frequency", "log_monetary", "age_filled"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(
        "sls_cust_id", F.col("segment").cast("int").alias("segment"), F.col("recency_days").cast("int"),
        "frequency", "monetary", F.col("age").cast("int").alias("age"))


def monthly_category_quantity(s: SilverFrames) -> DataFrame:
    """Quantity per category and order month."""
    dated = lines.with_category(s.sales, s.catalogue, s.categories).filter(F.col("sls_order_dt").isNotNull())
    return dated.groupBy("category", month_start("sls_order_dt").alias("month")).agg(
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("double").alias("quantity"))


def forecast_demand(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast quantity per category for the ``horizon`` months after the last month with sales.

    Model: quantity = (a + b * t) * season[month of year], with t the month
    index. The trend is fitted by least squares from grouped sums; the seasonal
    index is the category's mean ratio of actual to trend for that calendar
    month (1 where there is no history).
    """
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    h = history.withColumn("t", t)
    fit = h.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("quantity").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("quantity")).alias("sty"),
        F.max("t").alias("last_t"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    ratios = (h.join(fit.select("category", "intercept", "slope"), "category")
              .withColumn("trend", trend)
              .filter(F.col("trend") > 0)
              .groupBy("category", F.month("month").alias("moy"))
              .agg(F.avg(F.col("quantity") / F.col("trend")).alias("season")))
    last_t = history.agg(F.max(F.year("month") * 12 + F.month("month"))).first()[0]
    future = fit.select("category", "intercept", "slope", "n",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).withColumn(
        "t", (F.lit(last_t) + F.col("step")).cast("double"))
    future = future.withColumn("month", F.make_date(F.floor((F.col("t") - 1) / 12).cast("int"),
                                                    (F.pmod(F.col("t") - 1, F.lit(12)) + 1).cast("int"), F.lit(1)))
    out = future.join(ratios, (future["category"] == ratios["category"]) & (F.month("month") == ratios["moy"]), "left")
    forecast = F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("t")) * F.coalesce("season", F.lit(1.0)))
    return out.select(future["category"], "month", forecast.alias("forecast_quantity"),
                      F.col("slope").alias("trend_per_month"), F.col("n").cast("long").alias("history_months"))


def customer_segments_kmeans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return segment_customers(customer_features(s))


def monthly_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return forecast_demand(monthly_category_quantity(s))
