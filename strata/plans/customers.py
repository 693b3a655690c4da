"""Customer analytics over silver sales and the customer tables.

Aggregations group by customer id with map-side partial aggregation, so the
reseller account that holds a tenth of all lines is reduced inside each task
before anything is shuffled. Whole-table rankings (top customers, scores,
cumulative shares) use the range-partitioned operators of
``strata.operators.sequence`` or rank a bounded set of distinct values, never
a single-task window over customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, DEFAULT_REPORT_DATE
from strata.functions.cleanse import month_start, norm_key, prefer_source, whole_years
from strata.operators.dedup import keep_first
from strata.operators.joins import join_lookup
from strata.operators.sequence import running_total
from strata.operators.totals import group_totals
from strata.plans import silver
from strata.plans.gold import SilverFrames
from strata.session import checkpoint_dir
from strata.sources.tables import read_source


def order_summary_by_customer(sales: DataFrame) -> DataFrame:
    """Per customer id: distinct orders, lines, quantity, revenue, first and last order date, active days."""
    return group_totals(
        sales.filter(F.col("sls_cust_id").isNotNull()), sales.count(), by={"sls_cust_id": F.col("sls_cust_id")},
        distinct={"orders": F.trim("sls_ord_num"), "active_days": F.col("sls_order_dt")},
        sums={"lines": F.lit(1), "quantity": F.col("sls_quantity"), "sales_amount": F.col("sls_sales")},
        least={"first_order_date": F.col("sls_order_dt")}, greatest={"last_order_date": F.col("sls_order_dt")},
    ).select("sls_cust_id", "orders", "lines", "quantity", "sales_amount", "first_order_date", "last_order_date", "active_days")


def top_customers(sales: DataFrame, customers: DataFrame, locations: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue, ties kept, with names and smallest country.

    Ranks come from distinct revenue values: rank = 1 + customers at higher
    values. Only the k highest values can carry a rank <= k, so they are taken
    with a bounded top-k (at most k rows), ranked there, and broadcast back to
    the customers; however many customers tie, none of them meet in one task.
    """
    summary = order_summary_by_customer(sales).filter(F.col("sales_amount").isNotNull())
    known = summary.join(customers.filter(F.col("cst_id").isNotNull()).select(
        F.col("cst_id").alias("sls_cust_id"), "cst_key", "cst_firstname", "cst_lastname"), "sls_cust_id")
    levels = known.groupBy("sales_amount").agg(F.count(F.lit(1)).alias("_n"))
    top_levels = levels.orderBy(F.col("sales_amount").desc()).limit(k)
    higher = Window.orderBy(F.col("sales_amount").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_levels = (top_levels.withColumn("rnk", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int"))
                     .filter(F.col("rnk") <= k).select(F.col("sales_amount").alias("_level"), "rnk"))
    leaders = known.join(F.broadcast(ranked_levels), F.col("sales_amount") == F.col("_level"))
    countries = (locations.filter(F.col("cid").isNotNull())
                 .groupBy(norm_key("cid").alias("_loc")).agg(F.min("cntry").alias("country")))
    return (
        leaders.join(countries, norm_key("cst_key") == F.col("_loc"), "left")
        .select(F.col("sls_cust_id").alias("cst_id"), "cst_key", "cst_firstname", "cst_lastname",
                F.coalesce("country", F.lit("Unknown")).alias("country"), "sales_amount", "orders", "rnk")
    )


def rfm_scores(sales: DataFrame, as_of_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1..5: 1 + floor(5 * worse / N) for each measure.

    "Worse" counts customers with a strictly larger recency, or a strictly
    smaller frequency or revenue (NULL revenue is the smallest). The three
    measures are stacked as (measure, value) rows so that one running count over
    their distinct values, ordered by measure then value, ranks all three at
    once; the running count restarts per measure by subtracting N for each
    earlier measure.
    """
    base = order_summary_by_customer(sales).filter(F.col("last_order_date").isNotNull()).select(
        "sls_cust_id",
        F.datediff(F.lit(as_of_date).cast("date"), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("sales_amount").alias("monetary"),
    )
    checkpoint_dir(sales.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.count()
    # Measure index 0..2; recency is negated so that "worse" is always "smaller".
    stacked = base.select("sls_cust_id", F.explode(F.array(
        F.struct(F.lit(0).alias("m"), (-F.col("recency_days")).cast("long").alias("v")),
        F.struct(F.lit(1).alias("m"), F.col("frequency").cast("long").alias("v")),
        F.struct(F.lit(2).alias("m"), F.col("monetary").cast("long").alias("v")),
    )).alias("s")).select("sls_cust_id", "s.m", "s.v")
    levels = stacked.groupBy("m", "v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(levels, [F.col("m").asc(), F.col("v").asc_nulls_first()], "_n", "_cum").select(
        F.col("m").alias("_m"), F.col("v").alias("_v"),
        (F.col("_cum") - F.col("_n") - F.col("m") * F.lit(n)).alias("worse"))
    scored = stacked.join(ranked, (F.col("m") == F.col("_m")) & F.col("v").eqNullSafe(F.col("_v")))
    score = (F.floor(F.col("worse") * 5 / F.lit(max(n, 1))) + 1).cast("int")
    per_customer = scored.groupBy("sls_cust_id").agg(
        *[F.max(F.when(F.col("m") == i, score)).alias(name) for i, name in enumerate(("r_score", "f_score", "m_score"))])
    return base.join(per_customer, "sls_cust_id").select(
        "sls_cust_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


def _dated_customer_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers of each first-order month still buying k months later."""
    active = _dated_customer_lines(sales).select("sls_cust_id", month_start("sls_order_dt").alias("month")).distinct()
    cohorts = active.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "sls_cust_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", F.col("cohort_size").cast("long"), F.col("active").cast("long"),
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning(sales: DataFrame) -> DataFrame:
    """Per month: new and returning buying customers and their revenue."""
    monthly = (_dated_customer_lines(sales)
               .groupBy("sls_cust_id", month_start("sls_order_dt").alias("month"))
               .agg(F.sum("sls_sales").alias("amount")))
    first = monthly.groupBy("sls_cust_id").agg(F.min("month").alias("first_month"))
    tagged = monthly.join(first, "sls_cust_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    return tagged.groupBy("month").agg(
        F.count(F.when(F.col("is_new"), 1)).cast("long").alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).cast("long").alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("amount"))), F.lit(0)).cast("long").alias("new_amount"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("amount"))), F.lit(0)).cast("long").alias("returning_amount"),
    )


def purchase_intervals(sales: DataFrame) -> DataFrame:
    """Average, shortest and longest gap between a customer's successive distinct order dates.

    The window runs over one customer's distinct dates, which the calendar
    bounds (a few thousand days), whatever the number of lines.
    """
    days = _dated_customer_lines(sales).select("sls_cust_id", "sls_order_dt").distinct()
    gaps = days.withColumn(
        "gap", F.datediff("sls_order_dt", F.lag("sls_order_dt").over(Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")))
    ).filter(F.col("gap").isNotNull())
    return gaps.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.avg("gap").alias("avg_gap_days"),
        F.min("gap").cast("int").alias("min_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Customers by revenue (descending, then id) with cumulative revenue share."""
    revenue = order_summary_by_customer(sales).filter(F.col("sales_amount") > 0).select("sls_cust_id", "sales_amount")
    total = revenue.agg(F.sum("sales_amount")).first()[0] or 0
    ordered = running_total(revenue, [F.col("sales_amount").desc(), F.col("sls_cust_id").asc()], "sales_amount",
                            "_cum", position="position")
    share = F.col("_cum") / F.lit(float(total)) if total else F.lit(None).cast("double")
    before = (F.col("_cum") - F.col("sales_amount")) / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ordered.select("sls_cust_id", "position", "sales_amount", share.alias("cumulative_share"),
                          (before < 0.8).alias("in_top_80"))


AGE_BANDS = ((20, "<20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69"))


def age_band(age) -> F.Column:
    expr = F.when(age.isNull() | (age < 0), "Unknown")
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, label)
    return expr.otherwise("70+")


def best_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per silver customer id: the matching demographics row with the latest birth date, then smallest gen."""
    demo = demographics.filter(F.col("cid").isNotNull()).select(norm_key("cid").alias("_demo_key"), "bdate", "gen")
    matched = customers.filter(F.col("cst_id").isNotNull()).select("cst_id", "cst_key", "cst_gndr").join(
        demo, norm_key("cst_key") == F.col("_demo_key"), "left")
    return keep_first(matched, ["cst_id"], [F.col("bdate").desc_nulls_last(), F.col("gen").asc_nulls_first()])


def sales_by_age_band_gender(sales: DataFrame, customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Revenue by age band at order time and gender."""
    people = best_demographics(customers, demographics).select(
        F.col("cst_id").alias("_cid"), "bdate", prefer_source("cst_gndr", "gen").alias("_gender"))
    lines = join_lookup(sales.filter(F.col("sls_order_dt").isNotNull()), people, F.col("sls_cust_id"), "_cid")
    age = whole_years(F.col("bdate"), F.col("sls_order_dt"))
    return lines.select(
        age_band(age).alias("age_band"),
        F.when(F.col("_cid").isNull(), "Unknown").otherwise(F.col("_gender")).alias("gender"),
        "sls_cust_id", "sls_sales",
    ).groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("sls_cust_id").cast("long").alias("customers"),
        F.sum("sls_sales").cast("long").alias("sales_amount"),
    )


def customers_without_orders(customers: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Silver customers whose id never appears on an order line."""
    buyers = raw_sales.filter(F.col("sls_cust_id").isNotNull()).select(F.col("sls_cust_id").alias("cst_id")).distinct()
    return (customers.filter(F.col("cst_id").isNotNull()).join(buyers, "cst_id", "left_anti")
            .select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_create_date"))


def customer_geography(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                       as_of_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """Customer counts and average age by country and gender, from the customer dimension's rows."""
    from strata.plans.gold import dimension_customer_rows

    rows = dimension_customer_rows(customers, demographics, locations).filter(F.col("cst_id").isNotNull()).select(
        F.coalesce("cntry", F.lit("Unknown")).alias("country"), "gender", "cst_id", "bdate")
    people = rows.groupBy("country", "gender").agg(
        F.count_distinct("cst_id").cast("long").alias("customers"),
        F.count_distinct(F.when(F.col("bdate").isNotNull(), F.col("cst_id"))).cast("long").alias("with_birth_date"))
    ages = (rows.filter(F.col("bdate").isNotNull()).select("country", "gender", "cst_id", "bdate").distinct()
            .groupBy("country", "gender")
            .agg(F.avg(whole_years(F.col("bdate"), F.lit(as_of_date).cast("date"))).alias("avg_age")))
    return people.join(ages, ["country", "gender"], "left").select(
        "country", "gender", "customers", "with_birth_date", "avg_age")


# -- jobs over a folder of raw tables -------------------------------------------------
def _silver(spark: SparkSession, source_dir: str) -> SilverFrames:
    return SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)


def customer_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary_by_customer(_silver(spark, source_dir).sales)


def top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return top_customers(s.sales, s.customers, s.locations)


def customer_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(_silver(spark, source_dir).sales)


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(_silver(spark, source_dir).sales)


def new_vs_returning_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning(_silver(spark, source_dir).sales)


def customer_purchase_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_intervals(_silver(spark, source_dir).sales)


def customer_revenue_pareto_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_pareto(_silver(spark, source_dir).sales)


def sales_by_age_band_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return sales_by_age_band_gender(s.sales, s.customers, s.demographics)


def customers_without_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return customers_without_orders(s.customers, read_source(spark, source_dir, "crm_sales_details"))


def customer_geography_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _silver(spark, source_dir)
    return customer_geography(s.customers, s.demographics, s.locations)


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_WITH = f"WITH {silver.silver_cte_sql()},"
_D = f"DATE '{DEFAULT_REPORT_DATE}'"

CUSTOMER_SUMMARY_CTE_SQL = """
customer_summary AS (
    SELECT sls_cust_id, count(DISTINCT trim(sls_ord_num, ' ')) AS orders, count(*) AS lines,
           CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
           min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
           count(DISTINCT sls_order_dt) AS active_days
    FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
)"""

CUSTOMER_ORDER_SUMMARY_SQL = f"{_WITH}{CUSTOMER_SUMMARY_CTE_SQL}\nSELECT * FROM customer_summary"

TOP_CUSTOMERS_SQL = f"""{_WITH}{CUSTOMER_SUMMARY_CTE_SQL},
ranked AS (
    SELECT s.sls_cust_id AS cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, s.sales_amount, s.orders,
           CAST(rank() OVER (ORDER BY s.sales_amount DESC) AS INTEGER) AS rnk
    FROM customer_summary s JOIN silver_customers c ON c.cst_id = s.sls_cust_id
    WHERE s.sales_amount IS NOT NULL
)
SELECT r.cst_id, r.cst_key, r.cst_firstname, r.cst_lastname,
       coalesce((SELECT min(l.cntry) FROM silver_locations l
                 WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(r.cst_key, ' '))), 'Unknown') AS country,
       r.sales_amount, r.orders, r.rnk
FROM ranked r WHERE r.rnk <= 100
"""

CUSTOMER_RFM_SCORES_SQL = f"""{_WITH}{CUSTOMER_SUMMARY_CTE_SQL},
base AS (
    SELECT sls_cust_id, CAST({_D} - last_order_date AS INTEGER) AS recency_days, orders AS frequency,
           sales_amount AS monetary
    FROM customer_summary WHERE last_order_date IS NOT NULL
),
worse AS (
    SELECT *, rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1 AS rw,
              rank() OVER (ORDER BY frequency ASC NULLS FIRST) - 1 AS fw,
              rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1 AS mw,
              count(*) OVER () AS n
    FROM base
)
SELECT sls_cust_id, recency_days, frequency, monetary,
       CAST(floor(rw * 5 / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(fw * 5 / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(mw * 5 / n) + 1 AS INTEGER) AS m_score,
       CAST(floor(rw * 5 / n) + 1 AS INTEGER)::VARCHAR || CAST(floor(fw * 5 / n) + 1 AS INTEGER)::VARCHAR
           || CAST(floor(mw * 5 / n) + 1 AS INTEGER)::VARCHAR AS rfm
FROM worse
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_WITH}
active AS (SELECT DISTINCT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS month FROM silver_sales
           WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
cohorts AS (SELECT sls_cust_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
counts AS (
    SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset, count(*) AS active
    FROM active a JOIN cohorts c USING (sls_cust_id) GROUP BY 1, 2
)
SELECT k.cohort_month, k.month_offset, s.cohort_size, k.active, k.active / s.cohort_size AS retention
FROM counts k JOIN sizes s USING (cohort_month)
"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""{_WITH}
monthly AS (SELECT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS month, sum(sls_sales) AS amount
            FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2),
tagged AS (SELECT m.*, m.month = min(m.month) OVER (PARTITION BY m.sls_cust_id) AS is_new FROM monthly m)
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers, count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(coalesce(sum(amount) FILTER (WHERE is_new), 0) AS BIGINT) AS new_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_amount
FROM tagged GROUP BY month
"""

CUSTOMER_PURCHASE_INTERVALS_SQL = f"""{_WITH}
days AS (SELECT DISTINCT sls_cust_id, sls_order_dt FROM silver_sales
         WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
gaps AS (SELECT sls_cust_id, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
         FROM days)
SELECT sls_cust_id, count(*) AS gaps, avg(gap) AS avg_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY sls_cust_id
"""

CUSTOMER_REVENUE_PARETO_SQL = f"""{_WITH}{CUSTOMER_SUMMARY_CTE_SQL},
rev AS (SELECT sls_cust_id, sales_amount FROM customer_summary WHERE sales_amount > 0),
cum AS (SELECT *, row_number() OVER (ORDER BY sales_amount DESC, sls_cust_id) AS position,
               sum(sales_amount) OVER (ORDER BY sales_amount DESC, sls_cust_id ROWS UNBOUNDED PRECEDING) AS c,
               sum(sales_amount) OVER () AS total FROM rev)
SELECT sls_cust_id, position, sales_amount, c / total AS cumulative_share, (c - sales_amount) / total < 0.8 AS in_top_80
FROM cum
"""

_AGE_SQL = ("(year(sls_order_dt) - year(bdate) - CASE WHEN month(sls_order_dt) < month(bdate) OR "
            "(month(sls_order_dt) = month(bdate) AND day(sls_order_dt) < day(bdate)) THEN 1 ELSE 0 END)")

SALES_BY_AGE_BAND_GENDER_SQL = f"""{_WITH}
demo AS (
    SELECT cst_id, cst_gndr, bdate, gen FROM (
        SELECT c.cst_id, c.cst_gndr, d.bdate, d.gen,
               row_number() OVER (PARTITION BY c.cst_id ORDER BY d.bdate DESC NULLS LAST, d.gen NULLS FIRST) AS rn
        FROM silver_customers c
        LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
        WHERE c.cst_id IS NOT NULL
    ) t WHERE rn = 1
),
lines AS (
    SELECT s.sls_cust_id, s.sls_sales, d.bdate, s.sls_order_dt,
           CASE WHEN d.cst_id IS NULL THEN 'Unknown'
                WHEN d.cst_gndr <> 'N/A' THEN d.cst_gndr ELSE coalesce(d.gen, 'N/A') END AS gender
    FROM silver_sales s LEFT JOIN demo d ON s.sls_cust_id = d.cst_id
    WHERE s.sls_order_dt IS NOT NULL
),
banded AS (
    SELECT *, CASE WHEN {_AGE_SQL} IS NULL OR {_AGE_SQL} < 0 THEN 'Unknown'
                   WHEN {_AGE_SQL} < 20 THEN '<20' WHEN {_AGE_SQL} < 30 THEN '20-29' WHEN {_AGE_SQL} < 40 THEN '30-39'
                   WHEN {_AGE_SQL} < 50 THEN '40-49' WHEN {_AGE_SQL} < 60 THEN '50-59' WHEN {_AGE_SQL} < 70 THEN '60-69'
                   ELSE '70+' END AS age_band
    FROM lines
)
SELECT age_band, gender, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM banded GROUP BY age_band, gender
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""{_WITH}
buyers AS (SELECT DISTINCT sls_cust_id FROM crm_sales_details WHERE sls_cust_id IS NOT NULL)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_create_date FROM silver_customers
WHERE cst_id IS NOT NULL AND cst_id NOT IN (SELECT sls_cust_id FROM buyers)
"""

_AGE_AS_OF_SQL = (f"(year({_D}) - year(bdate) - CASE WHEN month({_D}) < month(bdate) OR "
                  f"(month({_D}) = month(bdate) AND day({_D}) < day(bdate)) THEN 1 ELSE 0 END)")


def _geography_sql() -> str:
    from strata.plans.gold import DIM_CUSTOMERS_BODY_SQL
    return f"""{_WITH}{DIM_CUSTOMERS_BODY_SQL},
rows AS (SELECT coalesce(cntry, 'Unknown') AS country, gender, cst_id, bdate FROM dim_customers WHERE cst_id IS NOT NULL),
people AS (SELECT country, gender, count(DISTINCT cst_id) AS customers,
                  count(DISTINCT CASE WHEN bdate IS NOT NULL THEN cst_id END) AS with_birth_date
           FROM rows GROUP BY 1, 2),
ages AS (SELECT country, gender, avg({_AGE_AS_OF_SQL}) AS avg_age
         FROM (SELECT DISTINCT country, gender, cst_id, bdate FROM rows WHERE bdate IS NOT NULL) d GROUP BY 1, 2)
SELECT p.country, p.gender, p.customers, p.with_birth_date, a.avg_age
FROM people p LEFT JOIN ages a USING (country, gender)
"""


CUSTOMER_GEOGRAPHY_SUMMARY_SQL = _geography_sql()
