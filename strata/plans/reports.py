"""Sales reports over silver order lines: the warehouse's analytical output.

Lines are aggregated with map-side partial aggregation (hot customers and
products are reduced within each task before the shuffle). Calendar reports
window over months or days, whose count the calendar bounds, not the data.
Product pairs are counted without ever materialising all pairs of a large
order in one task (see ``product_pairs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, GOLD
from strata.functions.cleanse import month_start, norm_key
from strata.operators.dedup import top_values_with_ties
from strata.operators.joins import join_lookup
from strata.operators.totals import deal, group_totals
from strata.plans import lines, silver
from strata.plans.gold import SilverFrames
from strata.session import checkpoint_dir, scratch_root
from strata.sources.storage import Warehouse


def _dated(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("sls_order_dt").isNotNull())


def report_lines(s: SilverFrames) -> DataFrame:
    """Silver lines with their category and customer country."""
    with_cat = lines.with_category(s.sales, s.catalogue, s.categories)
    return lines.with_country(with_cat, s.customers, s.locations)


def sales_by_month_category_country(s: SilverFrames) -> DataFrame:
    """Orders, lines, quantity and revenue by order month, product category and customer country."""
    totals = group_totals(
        _dated(report_lines(s)), s.sales.count(),
        by={"month": month_start("sls_order_dt"), "category": F.col("category"), "country": F.col("country")},
        distinct={"orders": F.col("sls_ord_num")},
        sums={"lines": F.lit(1), "quantity": F.col("sls_quantity"), "sales_amount": F.col("sls_sales")})
    return totals.select("month", "category", "country", "orders", "lines", "quantity", "sales_amount")


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Monthly revenue and orders on a gap-free calendar, with year-to-date total and month-on-month change."""
    monthly = (_dated(sales).groupBy(month_start("sls_order_dt").alias("month"))
               .agg(F.sum("sls_sales").alias("amt"), F.count_distinct("sls_ord_num").alias("ord")))
    calendar = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month", F.coalesce("amt", F.lit(0)).cast("long").alias("sales_amount"),
        F.coalesce("ord", F.lit(0)).cast("long").alias("orders"))
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("sales_amount").over(Window.orderBy("month"))
    return filled.select(
        "month", "sales_amount", "orders", F.sum("sales_amount").over(ytd).cast("long").alias("ytd_amount"),
        F.when(prev != 0, (F.col("sales_amount") - prev) / prev).alias("mom_change"))


def yearly_category_growth(s: SilverFrames) -> DataFrame:
    """Yearly revenue per category with growth over the previous year."""
    yearly = (_dated(lines.with_category(s.sales, s.catalogue, s.categories))
              .groupBy(F.year("sls_order_dt").alias("order_year"), "category")
              .agg(F.count(F.lit(1)).cast("long").alias("lines"), F.sum("sls_sales").cast("long").alias("sales_amount")))
    previous = yearly.select((F.col("order_year") + 1).alias("order_year"), "category",
                             F.col("sales_amount").alias("prev_amount"))
    joined = yearly.join(previous, ["order_year", "category"], "left")
    prev = F.coalesce("prev_amount", F.lit(0)).cast("long")
    return joined.select(
        F.col("order_year").cast("int"), "category", "lines", "sales_amount", prev.alias("prev_amount"),
        F.when(prev != 0, (F.col("sales_amount") - prev) / prev).alias("growth"))


def top_products_per_category(s: SilverFrames, k: int = 5) -> DataFrame:
    """The k best-selling product numbers by revenue within each category, ties kept."""
    known = s.catalogue.filter(F.col("prd_key").isNotNull()).select(norm_key("prd_key").alias("_pn")).distinct()
    # Lines are summed before the joins, so a best seller takes part in them as one row.
    sold = s.sales.groupBy(norm_key("sls_prd_key").alias("sls_prd_key")).agg(
        F.sum("sls_sales").cast("long").alias("sales_amount"), F.sum("sls_quantity").cast("long").alias("quantity"))
    totals = (lines.with_category(sold, s.catalogue, s.categories).withColumnRenamed("sls_prd_key", "product_number")
              .join(known, F.col("product_number") == F.col("_pn"), "left_semi"))
    top = top_values_with_ties(totals, ["category"], "sales_amount", k)
    return top.select("category", "product_number", "sales_amount", "quantity", F.col("rnk").cast("int"))


def category_revenue_share(s: SilverFrames) -> DataFrame:
    """Each category's lines, quantity, revenue and share of total revenue (categories are few)."""
    per_cat = lines.with_category(s.sales, s.catalogue, s.categories).groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum("sls_quantity").cast("long").alias("quantity"),
        F.sum("sls_sales").cast("long").alias("sales_amount"))
    total = F.sum("sales_amount").over(Window.partitionBy(F.lit(1)))
    return per_cat.select("category", "lines", "quantity", "sales_amount",
                          F.when(total != 0, F.col("sales_amount") / total).alias("share"))


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order number (trimmed): lines, distinct products, quantity, revenue, date range, customers."""
    totals = group_totals(
        sales.filter(F.col("sls_ord_num").isNotNull()), sales.count(), by={"order_number": F.trim("sls_ord_num")},
        distinct={"products": norm_key("sls_prd_key"), "customers": F.col("sls_cust_id")},
        sums={"lines": F.lit(1), "quantity": F.col("sls_quantity"), "sales_amount": F.col("sls_sales")},
        least={"first_order_date": F.col("sls_order_dt")}, greatest={"last_order_date": F.col("sls_order_dt")})
    return totals.select("order_number", "lines", "products", "quantity", "sales_amount", "first_order_date", "last_order_date", "customers")


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders by number of lines, with their average revenue."""
    return order_summary(sales).groupBy("lines").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.avg("sales_amount").alias("avg_amount"))


def order_backlog_daily(sales: DataFrame) -> DataFrame:
    """Per calendar day: lines ordered but not yet shipped, their amount, and how many of them are past their due date.

    A sweep over days: lines are added at their order date and taken away at their ship date, and count as overdue from
    the day after their due date. No line is expanded to the days it is open: lines with the same dates go together,
    and what is left after that is one row of changes a day, to add up in order. Lines without an order or ship
    date don't count.
    """
    dates = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).groupBy(
        F.col("sls_order_dt").alias("ordered"), F.col("sls_ship_dt").alias("shipped"), F.col("sls_due_dt").alias("due")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("amount"))
    none = F.lit(0).cast("long")
    late_from = F.greatest("ordered", F.date_add("due", 1))
    late = F.col("due").isNotNull() & (late_from < F.col("shipped"))

    def change(day: str | Column, lines: Column, amount: Column, overdue: Column) -> Column:
        return F.struct((F.col(day) if isinstance(day, str) else day).alias("day"), lines.alias("lines"), amount.alias("amount"), overdue.alias("overdue"))

    changes = dates.filter("ordered < shipped").select(F.inline(F.array(
        change("ordered", F.col("n"), F.col("amount"), none),
        change("shipped", -F.col("n"), -F.col("amount"), F.when(late, -F.col("n")).otherwise(none)),
        change(late_from, none, none, F.when(late, F.col("n")).otherwise(none)))))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("lines", "amount", "overdue")])
    calendar = dates.agg(F.min("ordered").alias("lo"), F.max("shipped").alias("hi")).filter("lo <= hi").select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(daily, "day", "left").select("day", *[
        F.coalesce(F.sum(c).over(so_far), none).cast("long").alias(name)
        for c, name in (("lines", "open_lines"), ("amount", "open_amount"), ("overdue", "overdue_lines"))])


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Monthly days from order to shipment and the share of lines shipped by the due date."""
    shipped = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).withColumn(
        "lead", F.datediff("sls_ship_dt", "sls_order_dt"))
    on_time = F.when(F.col("sls_due_dt").isNotNull(), (F.col("sls_ship_dt") <= F.col("sls_due_dt")).cast("int"))
    return shipped.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.avg("lead").alias("avg_lead_days"),
        F.min("lead").cast("int").alias("min_lead_days"), F.max("lead").cast("int").alias("max_lead_days"),
        F.avg(on_time).alias("on_time_share"))


def daily_sales_rolling_7d(sales: DataFrame) -> DataFrame:
    """Daily revenue on a gap-free calendar with a trailing seven-day total and average."""
    daily = _dated(sales).groupBy(F.col("sls_order_dt").alias("order_date")).agg(F.sum("sls_sales").alias("amt"))
    calendar = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left").select(
        "order_date", F.coalesce("amt", F.lit(0)).cast("long").alias("sales_amount"))
    trailing = Window.orderBy("order_date").rowsBetween(-6, 0)
    rolled = filled.withColumn("rolling_7d", F.sum("sales_amount").over(trailing).cast("long"))
    return rolled.withColumn("rolling_avg_7d", F.col("rolling_7d") / 7)


def order_products(sales: DataFrame) -> DataFrame:
    """Distinct (order number, normalised product number) pairs."""
    bought = (sales.filter(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
              .select(F.trim("sls_ord_num").alias("order_number"), norm_key("sls_prd_key").alias("product")))
    return deal(bought, sales.count(), "order_number", "product").distinct()


def product_pairs(memberships: DataFrame, chunk_size: int = 64) -> DataFrame:
    """Count, for every unordered product pair, the orders holding both.

    Each order's products are hashed into ceil(n / chunk_size) chunks, and a
    pair is counted in the task of its two chunks (lo, hi). A row is copied to
    the chunk pairs it takes part in, so every join group holds at most two
    chunks: an order with thousands of products is spread over many tasks
    instead of building all of its pairs in one. Orders of up to chunk_size
    products use one chunk, a plain self-join on the order. The chunked rows
    feed both sides of the join, so they are checkpointed once.
    """
    sizes = memberships.groupBy("order_number").agg(F.count(F.lit(1)).alias("_n"))
    chunked = (memberships.join(sizes.hint("shuffle_hash"), "order_number")
               .withColumn("_chunks", F.ceil(F.col("_n") / F.lit(chunk_size)).cast("int"))
               .withColumn("_chunk", F.pmod(F.xxhash64("product"), F.col("_chunks")).cast("int"))
               .select("order_number", "product", "_chunk", "_chunks"))
    checkpoint_dir(memberships.sparkSession)
    chunked = chunked.checkpoint(eager=True)
    left = chunked.select("order_number", F.col("product").alias("product_a"), F.col("_chunk").alias("_lo"),
                          F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_hi"))
    right = chunked.select("order_number", F.col("product").alias("product_b"), F.col("_chunk").alias("_hi"),
                           F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_lo"))
    count, group = chunked.count(), ["order_number", "_lo", "_hi"]
    pairs = deal(left, count, *group).join(deal(right, count, *group), group).filter(
        (F.col("_lo") < F.col("_hi")) | (F.col("product_a") < F.col("product_b")))
    return pairs.select(F.least("product_a", "product_b").alias("product_a"),
                        F.greatest("product_a", "product_b").alias("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("together"))


def product_pair_affinity(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs bought together in at least ``min_orders`` orders, with confidence and lift.

    A pair can only reach min_orders when both products do, so products below
    it are dropped before pairing (exact, not a sample). The (order, product)
    memberships are computed once and checkpointed; product counts, the order
    total and the pairs all read that copy.
    """
    checkpoint_dir(sales.sparkSession)
    memberships = order_products(sales).checkpoint(eager=True)
    counts = memberships.groupBy("product").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    orders = sales.filter(F.col("sls_ord_num").isNotNull()).select(F.trim("sls_ord_num").alias("order_number"))
    total_orders = deal(orders, sales.count(), "order_number").distinct().count()
    frequent = counts.filter(F.col("orders") >= min_orders)
    candidates = join_lookup(memberships, frequent.select(F.col("product").alias("_frequent")), F.col("product"), "_frequent", "left_semi", large=True)
    pairs = product_pairs(candidates).filter(F.col("together") >= min_orders)
    a = frequent.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    b = frequent.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    out = pairs.join(a, "product_a").join(b, "product_b")
    return out.select(
        "product_a", "product_b", "together", "orders_a", "orders_b",
        (F.col("together") / F.col("orders_a")).alias("confidence_ab"),
        (F.col("together") * F.lit(float(total_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def price_outliers(sales: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines whose unit price is above factor x or below 1/factor x the product's median price.

    The median comes from a (product, price, count) histogram, so a best-selling
    product costs one row per distinct price, not one per line.
    """
    priced = sales.filter((F.col("sls_price") > 0) & F.col("sls_prd_key").isNotNull()).withColumn(
        "product_number", norm_key("sls_prd_key"))
    histogram = priced.groupBy("product_number", "sls_price").agg(F.count(F.lit(1)).alias("_freq"))
    medians = histogram.groupBy(F.col("product_number").alias("_product")).agg(
        F.percentile(F.col("sls_price"), F.lit(0.5), F.col("_freq")).alias("median_price"))
    flagged = join_lookup(priced, medians, F.col("product_number"), "_product", "inner", large=True).filter(
        (F.col("sls_price") > F.col("median_price") * factor) | (F.col("sls_price") < F.col("median_price") / factor))
    return flagged.select("sls_ord_num", "product_number", "sls_order_dt", "sls_price", "median_price",
                          (F.col("sls_price") / F.col("median_price")).alias("ratio"))


def sales_by_country_year(s: SilverFrames) -> DataFrame:
    """Yearly lines, orders, customers and revenue by customer country."""
    totals = group_totals(
        _dated(lines.with_country(s.sales, s.customers, s.locations)), s.sales.count(),
        by={"order_year": F.year("sls_order_dt").cast("int"), "country": F.col("country")},
        distinct={"orders": F.col("sls_ord_num"), "customers": F.col("sls_cust_id")},
        sums={"lines": F.lit(1), "sales_amount": F.col("sls_sales"), "_priced": F.col("sls_sales").isNotNull().cast("int")})
    return totals.select("order_year", "country", "lines", "orders", "customers", "sales_amount",
                         F.when(F.col("_priced") > 0, F.col("sales_amount") / F.col("_priced")).alias("avg_line_amount"))


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct customers per month (order independent)."""
    return _dated(sales).groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.approx_count_distinct("sls_cust_id", rsd).cast("long").alias("approx_customers"))


def approx_order_value_percentiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per first-order month: exact order count and approximate 50th, 90th and 99th percentile order value."""
    orders = order_summary(sales).filter(F.col("first_order_date").isNotNull())
    pct = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy(month_start("first_order_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), pct.alias("_p")).select(
        "month", "orders", F.col("_p")[0].cast("long").alias("p50"), F.col("_p")[1].cast("long").alias("p90"),
        F.col("_p")[2].cast("long").alias("p99"))


def approx_top_products(raw_sales: DataFrame, share: float = 0.02, k: int = 20) -> DataFrame:
    """Products with at least ``share`` of the lines, filled up with the next most frequent ones to ``k``, in one aggregation pass.

    Line counts per product are combined inside each task before the shuffle,
    so the pass moves one row per product per task; the top k are then taken
    with a bounded top-k, never a full sort: no more than 1 / ``share`` products can reach the share.
    """
    counts = (raw_sales.filter(F.col("sls_prd_key").isNotNull())
              .groupBy(norm_key("sls_prd_key").alias("product_number"))
              .agg(F.count(F.lit(1)).cast("long").alias("approx_lines")))
    most = [F.col("approx_lines").desc(), F.col("product_number")]
    top = counts.orderBy(*most).limit(max(k, int(1 / share) + 1)).withColumn("_rank", F.row_number().over(Window.orderBy(*most)))
    total = raw_sales.filter(F.col("sls_prd_key").isNotNull()).count()
    return top.filter((F.col("approx_lines") / F.lit(total) >= share) | (F.col("_rank") <= k)).drop("_rank")


def stratified_sample(s: SilverFrames, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of about ``fraction`` of each (order year, category) stratum.

    Rows are grouped with their exact copies; a group of m copies contributes
    floor(m * fraction + u) rows, u a uniform value hashed from the seed and the
    row. Every row (m = 1) is thus kept with probability ``fraction``, large
    groups of copies contribute their expected share without one task
    expanding them, and the result depends only on the data and the seed, not
    on partitioning.
    """
    cols = ["order_year", "category", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales",
            "sls_quantity", "sls_price"]
    raw = [c for c in cols if c not in ("order_year", "category")]
    copies = deal(s.sales.select(*raw), s.sales.count(), "sls_ord_num", "sls_prd_key", "sls_cust_id").groupBy(*raw).agg(F.count(F.lit(1)).alias("_m"))
    grouped = lines.with_category(copies, s.catalogue, s.categories).withColumn("order_year", F.year("sls_order_dt").cast("int"))
    uniform = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / F.lit(float(1 << 30))
    kept = grouped.withColumn("_k", F.floor(F.col("_m") * F.lit(fraction) + uniform).cast("int")).filter(F.col("_k") > 0)
    return kept.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_k")))).select(*cols)


# -- jobs over a folder of raw tables -------------------------------------------------
def _silver(spark: SparkSession, source_dir: str) -> SilverFrames:
    return SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)


def sales_by_month_category_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report as a gold table of a fresh warehouse and return it."""
    warehouse = Warehouse(spark, scratch_root(spark, "sales-report"))
    warehouse.replace(GOLD, "sales_by_month_category_country", sales_by_month_category_country(_silver(spark, source_dir)))
    return warehouse.read(GOLD, "sales_by_month_category_country")


def monthly_sales_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_trend(_silver(spark, source_dir).sales)


def yearly_category_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_category_growth(_silver(spark, source_dir))


def top_products_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_per_category(_silver(spark, source_dir))


def category_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share(_silver(spark, source_dir))


def order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(_silver(spark, source_dir).sales)


def basket_size_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_distribution(_silver(spark, source_dir).sales)


def shipping_lead_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_lead_times(_silver(spark, source_dir).sales)


def daily_sales_rolling_7d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales_rolling_7d(_silver(spark, source_dir).sales)


def order_backlog_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_backlog_daily(_silver(spark, source_dir).sales)


def product_pair_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pair_affinity(_silver(spark, source_dir).sales)


def price_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_outliers(_silver(spark, source_dir).sales)


def sales_by_country_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_country_year(_silver(spark, source_dir))


def approx_distinct_customers_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_monthly(_silver(spark, source_dir).sales)


def approx_order_value_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_percentiles(_silver(spark, source_dir).sales)


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.sources.tables import read_source
    return approx_top_products(read_source(spark, source_dir, "crm_sales_details"))


def stratified_sales_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stratified_sample(_silver(spark, source_dir))


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_WITH = f"WITH {silver.silver_cte_sql()},{lines.LINE_LOOKUPS_CTE_SQL}"

SALES_BY_MONTH_CATEGORY_COUNTRY_SQL = f"""{_WITH}
SELECT date_trunc('month', sls_order_dt)::DATE AS month, category, country, count(DISTINCT sls_ord_num) AS orders,
       count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM report_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2, 3
"""

MONTHLY_SALES_TREND_SQL = f"""WITH {silver.silver_cte_sql()},
monthly AS (SELECT date_trunc('month', sls_order_dt)::DATE AS month, sum(sls_sales) AS amt,
                   count(DISTINCT sls_ord_num) AS ord FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly),
filled AS (SELECT c.month, CAST(coalesce(m.amt, 0) AS BIGINT) AS sales_amount, CAST(coalesce(m.ord, 0) AS BIGINT) AS orders
           FROM cal c LEFT JOIN monthly m USING (month))
SELECT month, sales_amount, orders,
       CAST(sum(sales_amount) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS ytd_amount,
       CASE WHEN lag(sales_amount) OVER (ORDER BY month) <> 0
            THEN (sales_amount - lag(sales_amount) OVER (ORDER BY month)) / lag(sales_amount) OVER (ORDER BY month) END
           AS mom_change
FROM filled
"""

YEARLY_CATEGORY_GROWTH_SQL = f"""{_WITH},
yearly AS (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, category, count(*) AS lines,
                  CAST(sum(sls_sales) AS BIGINT) AS sales_amount
           FROM report_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT y.order_year, y.category, y.lines, y.sales_amount, CAST(coalesce(p.sales_amount, 0) AS BIGINT) AS prev_amount,
       CASE WHEN coalesce(p.sales_amount, 0) <> 0 THEN (y.sales_amount - p.sales_amount) / p.sales_amount END AS growth
FROM yearly y LEFT JOIN yearly p ON p.order_year = y.order_year - 1 AND p.category = y.category
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_WITH},
totals AS (
    SELECT category, upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
           CAST(sum(sls_quantity) AS BIGINT) AS quantity
    FROM report_lines
    WHERE upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL)
    GROUP BY 1, 2
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS rnk
           FROM totals)
SELECT category, product_number, sales_amount, quantity, rnk FROM ranked WHERE rnk <= 5
"""

CATEGORY_REVENUE_SHARE_SQL = f"""{_WITH},
per_cat AS (SELECT category, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
                   CAST(sum(sls_sales) AS BIGINT) AS sales_amount FROM report_lines GROUP BY 1)
SELECT category, lines, quantity, sales_amount,
       CASE WHEN sum(sales_amount) OVER () <> 0 THEN sales_amount / sum(sales_amount) OVER () END AS share
FROM per_cat
"""

ORDER_SUMMARY_CTE_SQL = """
orders AS (
    SELECT trim(sls_ord_num, ' ') AS order_number, count(*) AS lines,
           count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
           CAST(sum(sls_sales) AS BIGINT) AS sales_amount, min(sls_order_dt) AS first_order_date,
           max(sls_order_dt) AS last_order_date, count(DISTINCT sls_cust_id) AS customers
    FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1
)"""

ORDER_SUMMARY_SQL = f"WITH {silver.silver_cte_sql()},{ORDER_SUMMARY_CTE_SQL}\nSELECT * FROM orders"

BASKET_SIZE_DISTRIBUTION_SQL = (f"WITH {silver.silver_cte_sql()},{ORDER_SUMMARY_CTE_SQL}\n"
                                "SELECT lines, count(*) AS orders, avg(sales_amount) AS avg_amount FROM orders GROUP BY lines")

SHIPPING_LEAD_TIMES_SQL = f"""WITH {silver.silver_cte_sql()}
SELECT date_trunc('month', sls_order_dt)::DATE AS month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_lead_days, CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_lead_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_lead_days,
       avg(CASE WHEN sls_due_dt IS NOT NULL THEN CASE WHEN sls_ship_dt <= sls_due_dt THEN 1 ELSE 0 END END) AS on_time_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""

DAILY_SALES_ROLLING_7D_SQL = f"""WITH {silver.silver_cte_sql()},
daily AS (SELECT sls_order_dt AS order_date, sum(sls_sales) AS amt FROM silver_sales
          WHERE sls_order_dt IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM daily),
filled AS (SELECT c.order_date, CAST(coalesce(d.amt, 0) AS BIGINT) AS sales_amount FROM cal c LEFT JOIN daily d USING (order_date))
SELECT order_date, sales_amount,
       CAST(sum(sales_amount) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d,
       sum(sales_amount) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7 AS rolling_avg_7d
FROM filled
"""

PRODUCT_PAIR_AFFINITY_SQL = f"""WITH {silver.silver_cte_sql()},
op AS (SELECT DISTINCT trim(sls_ord_num, ' ') AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales
       WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
pc AS (SELECT p, count(*) AS n FROM op GROUP BY p),
total AS (SELECT count(DISTINCT trim(sls_ord_num, ' ')) AS t FROM silver_sales WHERE sls_ord_num IS NOT NULL),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS together FROM op a JOIN op b ON a.o = b.o AND a.p < b.p
          GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, together, pa.n AS orders_a, pb.n AS orders_b, together / pa.n AS confidence_ab,
       together * (SELECT t FROM total) / (pa.n * pb.n) AS lift
FROM pairs JOIN pc pa ON pa.p = product_a JOIN pc pb ON pb.p = product_b
"""

PRICE_OUTLIERS_SQL = f"""WITH {silver.silver_cte_sql()},
priced AS (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS product_number FROM silver_sales
           WHERE sls_price > 0 AND sls_prd_key IS NOT NULL),
med AS (SELECT product_number, quantile_cont(sls_price, 0.5) AS median_price FROM priced GROUP BY 1)
SELECT p.sls_ord_num, p.product_number, p.sls_order_dt, p.sls_price, m.median_price, p.sls_price / m.median_price AS ratio
FROM priced p JOIN med m USING (product_number)
WHERE p.sls_price > m.median_price * 3 OR p.sls_price < m.median_price / 3
"""

SALES_BY_COUNTRY_YEAR_SQL = f"""{_WITH}
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, country, count(*) AS lines,
       count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_cust_id) AS customers,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount, sum(sls_sales) / count(sls_sales) AS avg_line_amount
FROM report_lines WHERE sls_order_dt IS NOT NULL GROUP BY 1, 2
"""

APPROX_TOP_PRODUCTS_SQL = """
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS approx_lines
FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1
QUALIFY row_number() OVER (ORDER BY count(*) DESC, product_number) <= 20 OR 50 * count(*) >= sum(count(*)) OVER ()
"""

ORDER_BACKLOG_DAILY_SQL = f"""WITH {silver.silver_cte_sql()},
dated AS (SELECT * FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(sls_order_dt), max(sls_ship_dt), INTERVAL 1 DAY)) AS DATE) AS day FROM dated)
SELECT day, count(sls_order_dt) AS open_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS open_amount,
       count(*) FILTER (WHERE sls_due_dt < day) AS overdue_lines
FROM days LEFT JOIN dated ON sls_order_dt <= day AND day < sls_ship_dt GROUP BY day
"""
