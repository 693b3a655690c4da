"""Data-quality reports on the bronze and silver tables.

They expose what the cleansing rules repair or cannot repair: repeated
customers, keys that do not conform, orphans, impossible dates, repaired
amounts, broken product intervals and unmapped codes. All are aggregations
(with map-side combining) or anti-joins against distinct key sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import DEFAULT_AS_OF
from strata.functions.cleanse import code_of, norm_key, parse_int_date, repair_amount, derive_price
from strata.plans import silver
from strata.plans.gold import SilverFrames
from strata.sources.tables import Sources, read_source


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def customer_duplicate_report(raw_customers: DataFrame) -> DataFrame:
    """Customer ids delivered more than once: records, distinct records and dates, newest date, name changes."""
    full_row = F.struct(*[F.col(c) for c in raw_customers.columns])
    names = F.struct(F.trim("cst_firstname"), F.trim("cst_lastname"))
    return (raw_customers.filter(F.col("cst_id").isNotNull()).groupBy("cst_id")
            .agg(F.count(F.lit(1)).cast("long").alias("records"),
                 F.count_distinct(full_row).cast("long").alias("distinct_records"),
                 F.count_distinct("cst_create_date").cast("long").alias("distinct_dates"),
                 F.max("cst_create_date").alias("newest_create_date"),
                 (F.count_distinct(names) > 1).alias("names_differ"))
            .filter(F.col("records") >= 2))


def _match_counts(rows: DataFrame, name: str) -> DataFrame:
    return (rows.filter(F.col("cid").isNotNull()).groupBy(norm_key("cid").alias("_key"))
            .agg(F.count(F.lit(1)).alias(name)))


def customer_key_match_report(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per silver customer: how many ERP demographics and location rows carry its key."""
    demo = _match_counts(demographics, "demo_matches").withColumnRenamed("_key", "_dk")
    loc = _match_counts(locations, "loc_matches").withColumnRenamed("_key", "_lk")
    base = customers.filter(F.col("cst_id").isNotNull()).select("cst_id", "cst_key", norm_key("cst_key").alias("_ck"))
    joined = base.join(demo, F.col("_ck") == F.col("_dk"), "left").join(loc, F.col("_ck") == F.col("_lk"), "left")
    d = F.coalesce("demo_matches", F.lit(0)).cast("long")
    l_ = F.coalesce("loc_matches", F.lit(0)).cast("long")
    status = (F.when((d > 0) & (l_ > 0), "both").when(d > 0, "demographics_only")
              .when(l_ > 0, "location_only").otherwise("neither"))
    return joined.select("cst_id", "cst_key", d.alias("demo_matches"), l_.alias("loc_matches"), status.alias("status"))


def erp_orphan_keys(raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Conformed ERP keys (or NULL) that match no CRM customer key, with their row counts."""
    known = raw_customers.filter(F.col("cst_key").isNotNull()).select(norm_key("cst_key").alias("_known")).distinct()

    def orphans(rows: DataFrame, source: str) -> DataFrame:
        keyed = rows.select("cid", norm_key("cid").alias("_key"))
        unmatched = keyed.join(known, F.col("_key") == F.col("_known"), "left_anti")
        return unmatched.groupBy("cid").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(source).alias("source"), "cid", "rows")

    return orphans(demographics, "demographics").unionByName(orphans(locations, "locations"))


def erp_key_conflicts(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Conformed ERP keys delivered more than once with different cleaned values."""
    def conflicts(rows: DataFrame, source: str, value: Column) -> DataFrame:
        return (rows.filter(F.col("cid").isNotNull()).groupBy(norm_key("cid").alias("_key"))
                .agg(F.min("cid").alias("cid"), F.count(F.lit(1)).cast("long").alias("rows"),
                     F.count_distinct(value).cast("long").alias("distinct_values"))
                .filter(F.col("distinct_values") >= 2)
                .select(F.lit(source).alias("source"), "cid", "rows", "distinct_values"))

    return conflicts(demographics, "demographics", F.struct("bdate", "gen")).unionByName(
        conflicts(locations, "locations", F.struct("cntry")))


def sales_orphan_lines(raw_sales: DataFrame, products: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Lines whose product number or customer id refers to nothing, per issue and offending value.

    Lines are counted per value before the join, so a value that many lines hold is one row there.
    """
    known_products = products.filter(F.col("prd_key").isNotNull()).select(norm_key("prd_key").alias("_known")).distinct()
    known_customers = raw_customers.filter(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("_known")).distinct()

    def unknown(issue: str, column: str, key: Column, known: DataFrame) -> DataFrame:
        per_value = raw_sales.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias("lines"),
                                                  F.sum("sls_sales").cast("long").alias("raw_amount"))
        return per_value.join(known, key == F.col("_known"), "left_anti").select(
            F.lit(issue).alias("issue"), F.col(column).cast("string").alias("value"), "lines", "raw_amount")

    return unknown("unknown_product", "sls_prd_key", norm_key("sls_prd_key"), known_products).unionByName(
        unknown("unknown_customer", "sls_cust_id", F.col("sls_cust_id"), known_customers))


def sales_date_anomalies(raw_sales: DataFrame) -> DataFrame:
    """Lines per date problem and order year; a line counts once under each problem it has."""
    o, s, d = (parse_int_date(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    dated = raw_sales.select(o.alias("o"), s.alias("s"), d.alias("d"))
    checks = [
        ("order_date_invalid", F.col("o").isNull()),
        ("ship_date_invalid", F.col("s").isNull()),
        ("due_date_invalid", F.col("d").isNull()),
        ("ship_before_order", F.col("s") < F.col("o")),
        ("due_before_order", F.col("d") < F.col("o")),
        ("shipped_after_due", F.col("s") > F.col("d")),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    exploded = dated.select(F.year("o").cast("int").alias("order_year"),
                            F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
    return exploded.groupBy("issue", "order_year").agg(F.count(F.lit(1)).cast("long").alias("lines")).select(
        "issue", "order_year", "lines")


def sales_repair_summary(raw_sales: DataFrame) -> DataFrame:
    """How often amount and price repairs fire, by reason; unresolved ones and the total change."""
    amount, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    amount_reason = (F.when(amount.isNull(), "missing").when(amount <= 0, "not_positive")
                     .when(amount != qty * F.abs(price), "inconsistent"))
    price_reason = F.when(price.isNull(), "missing").when(price <= 0, "not_positive")
    base = raw_sales.select(
        amount.alias("raw_amount"), price.alias("raw_price"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("new_amount"),
        derive_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
        amount_reason.alias("amount_reason"), price_reason.alias("price_reason"))
    amounts = base.filter(F.col("amount_reason").isNotNull()).select(
        F.lit("amount").alias("field"), F.col("amount_reason").alias("reason"), F.col("raw_amount").alias("raw"),
        F.col("new_amount").alias("new"))
    prices = base.filter(F.col("price_reason").isNotNull()).select(
        F.lit("price").alias("field"), F.col("price_reason").alias("reason"), F.col("raw_price").alias("raw"),
        F.col("new_price").alias("new"))
    delta = F.when(F.col("raw").isNotNull() & F.col("new").isNotNull(), F.col("new").cast("long") - F.col("raw"))
    return amounts.unionByName(prices).groupBy("field", "reason").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("new").isNull(), 1)).cast("long").alias("unresolved"),
        F.coalesce(F.sum(delta), F.lit(0)).cast("long").alias("delta_amount"))


def product_interval_anomalies(raw_products: DataFrame) -> DataFrame:
    """Product versions with an empty derived interval, a NULL key, or a delivered end that disagrees."""
    derived = silver.with_derived_end(raw_products).select(
        "prd_id", "prd_key", F.col("prd_start_dt").cast("date").alias("start_date"),
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("derived_end"),
        F.col("prd_end_dt").cast("date").alias("delivered_end"))
    issue = (F.when(F.col("derived_end") < F.col("start_date"), "empty_interval")
             .when(F.col("prd_key").isNull(), "null_key")
             .when(~F.col("delivered_end").eqNullSafe(F.col("derived_end")), "end_mismatch"))
    return derived.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "prd_id", "prd_key", "issue", "start_date", "derived_end", "delivered_end")


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks, exact distinct values, minimum and maximum of every column of one table.

    One scan: every value becomes a (column, number, text) row, where ``number``
    carries integers so that they order by value and ``text`` is the value's
    plain text (dates and timestamps as text already order by value). Rows are
    counted per distinct value (combined within each task first, so a frequent
    value costs one row per task), then per column.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f.name)
        number = c.cast("long") if isinstance(f.dataType, (T.IntegerType, T.LongType)) else F.lit(None).cast("long")
        blank = (F.trim(c) == "") if isinstance(f.dataType, T.StringType) else F.lit(False)
        cells.append(F.struct(F.lit(f.name).alias("column_name"), number.alias("num"),
                              _as_text(c, f.dataType).alias("txt"), blank.alias("blank")))
    values = df.select(F.explode(F.array(*cells)).alias("s")).select("s.*")
    per_value = values.groupBy("column_name", "num", "txt", "blank").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("txt").isNotNull()
    key = F.struct("num", "txt")
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(~present, F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count(F.when(present, 1)).cast("long").alias("distinct_values"),
        F.min(F.when(present, key)).alias("_lo"), F.max(F.when(present, key)).alias("_hi"))
    instants = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]

    def shown(value: str) -> Column:  # distinct to the microsecond, shown to the second
        return F.when(F.col("column_name").isin(instants), F.substring(value, 1, 19)).otherwise(F.col(value))

    return per_column.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                             "distinct_values", shown("_lo.txt").alias("min_value"), shown("_hi.txt").alias("max_value"))


def column_profile(sources: Sources) -> DataFrame:
    return _union([profile_table(name, df) for name, df in sources.as_dict().items()])


# Columns whose codes the cleansing rules decode, with the codes they map.
DECODED_COLUMNS = (
    ("crm_cust_info", "cst_material_status", ("F", "M")),
    ("crm_cust_info", "cst_gndr", ("F", "M")),
    ("crm_prd_info", "prd_line", ("M", "R", "S", "T")),
    ("erp_cust_az12", "gen", ("F", "FEMALE", "M", "MALE")),
)


def unknown_codes(sources: Sources) -> DataFrame:
    """Raw code values that decode to the default label, exactly as stored, with their row counts."""
    frames = []
    for table, column, codes in DECODED_COLUMNS:
        df = getattr(sources, table)
        unmapped = df.filter(~F.coalesce(code_of(column).isin(list(codes)), F.lit(False)))
        frames.append(unmapped.groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows"))
    return _union(frames)


# -- jobs over a folder of raw tables -------------------------------------------------
def customer_duplicate_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_duplicate_report(read_source(spark, source_dir, "crm_cust_info"))


def customer_key_match_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return customer_key_match_report(s.customers, s.demographics, s.locations)


def erp_orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return erp_orphan_keys(read_source(spark, source_dir, "crm_cust_info"), s.demographics, s.locations)


def erp_key_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return erp_key_conflicts(s.demographics, s.locations)


def sales_orphan_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SilverFrames.from_folder(spark, source_dir, DEFAULT_AS_OF)
    return sales_orphan_lines(read_source(spark, source_dir, "crm_sales_details"), s.catalogue,
                              read_source(spark, source_dir, "crm_cust_info"))


def sales_date_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_date_anomalies(read_source(spark, source_dir, "crm_sales_details"))


def sales_repair_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_repair_summary(read_source(spark, source_dir, "crm_sales_details"))


def product_interval_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_interval_anomalies(read_source(spark, source_dir, "crm_prd_info"))


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(Sources.from_folder(spark, source_dir))


def unknown_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unknown_codes(Sources.from_folder(spark, source_dir))


# -- the same results in DuckDB SQL over the raw tables ---------------------------
_WITH = f"WITH {silver.silver_cte_sql()},"

CUSTOMER_DUPLICATE_REPORT_SQL = """
WITH c AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
d AS (SELECT cst_id, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM c) t GROUP BY cst_id),
n AS (SELECT cst_id, count(*) AS pairs FROM (SELECT DISTINCT cst_id, trim(cst_firstname, ' ') AS f,
      trim(cst_lastname, ' ') AS l FROM c) t GROUP BY cst_id)
SELECT c.cst_id, count(*) AS records, any_value(d.distinct_records) AS distinct_records,
       count(DISTINCT c.cst_create_date) AS distinct_dates, max(c.cst_create_date) AS newest_create_date,
       any_value(n.pairs) > 1 AS names_differ
FROM c JOIN d USING (cst_id) JOIN n USING (cst_id)
GROUP BY c.cst_id HAVING count(*) >= 2
"""

CUSTOMER_KEY_MATCH_REPORT_SQL = f"""{_WITH}
dm AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_demographics WHERE cid IS NOT NULL GROUP BY 1),
lm AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_locations WHERE cid IS NOT NULL GROUP BY 1)
SELECT c.cst_id, c.cst_key, coalesce(dm.n, 0) AS demo_matches, coalesce(lm.n, 0) AS loc_matches,
       CASE WHEN coalesce(dm.n, 0) > 0 AND coalesce(lm.n, 0) > 0 THEN 'both'
            WHEN coalesce(dm.n, 0) > 0 THEN 'demographics_only'
            WHEN coalesce(lm.n, 0) > 0 THEN 'location_only' ELSE 'neither' END AS status
FROM silver_customers c
LEFT JOIN dm ON upper(rtrim(c.cst_key, ' ')) = dm.k
LEFT JOIN lm ON upper(rtrim(c.cst_key, ' ')) = lm.k
WHERE c.cst_id IS NOT NULL
"""

ERP_ORPHAN_KEYS_SQL = f"""{_WITH}
known AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_key IS NOT NULL)
SELECT 'demographics' AS source, cid, count(*) AS rows FROM silver_demographics
WHERE cid IS NULL OR upper(rtrim(cid, ' ')) NOT IN (SELECT k FROM known) GROUP BY cid
UNION ALL
SELECT 'locations', cid, count(*) FROM silver_locations
WHERE cid IS NULL OR upper(rtrim(cid, ' ')) NOT IN (SELECT k FROM known) GROUP BY cid
"""

ERP_KEY_CONFLICTS_SQL = f"""{_WITH}
d AS (SELECT min(cid) AS cid, count(*) AS rows, count(DISTINCT struct_pack(b := bdate, g := gen)) AS distinct_values
      FROM silver_demographics WHERE cid IS NOT NULL GROUP BY upper(rtrim(cid, ' '))),
l AS (SELECT min(cid) AS cid, count(*) AS rows, count(DISTINCT struct_pack(c := cntry)) AS distinct_values
      FROM silver_locations WHERE cid IS NOT NULL GROUP BY upper(rtrim(cid, ' ')))
SELECT 'demographics' AS source, cid, rows, distinct_values FROM d WHERE distinct_values >= 2
UNION ALL SELECT 'locations', cid, rows, distinct_values FROM l WHERE distinct_values >= 2
"""

SALES_ORPHAN_LINES_SQL = f"""{_WITH}
kp AS (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM silver_products WHERE prd_key IS NOT NULL),
kc AS (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT 'unknown_product' AS issue, sls_prd_key AS value, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS raw_amount
FROM crm_sales_details WHERE sls_prd_key IS NULL OR upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT k FROM kp)
GROUP BY sls_prd_key
UNION ALL
SELECT 'unknown_customer', CAST(sls_cust_id AS VARCHAR), count(*), CAST(sum(sls_sales) AS BIGINT)
FROM crm_sales_details WHERE sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM kc)
GROUP BY sls_cust_id
"""


def _int_date(c: str) -> str:
    return (f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


SALES_DATE_ANOMALIES_SQL = f"""
WITH d AS (SELECT {_int_date('sls_order_dt')} AS o, {_int_date('sls_ship_dt')} AS s, {_int_date('sls_due_dt')} AS d
           FROM crm_sales_details),
i AS (
    SELECT 'order_date_invalid' AS issue, o FROM d WHERE o IS NULL
    UNION ALL SELECT 'ship_date_invalid', o FROM d WHERE s IS NULL
    UNION ALL SELECT 'due_date_invalid', o FROM d WHERE d IS NULL
    UNION ALL SELECT 'ship_before_order', o FROM d WHERE s < o
    UNION ALL SELECT 'due_before_order', o FROM d WHERE d < o
    UNION ALL SELECT 'shipped_after_due', o FROM d WHERE s > d
)
SELECT issue, CAST(year(o) AS INTEGER) AS order_year, count(*) AS lines FROM i GROUP BY 1, 2
"""

SALES_REPAIR_SUMMARY_SQL = f"""{_WITH}
b AS (
    SELECT r.sls_sales AS raw_amount, r.sls_price AS raw_price,
           CASE WHEN r.sls_sales IS NULL OR r.sls_sales <= 0 OR r.sls_sales != r.sls_quantity * abs(r.sls_price)
                THEN r.sls_quantity * abs(r.sls_price) ELSE r.sls_sales END AS new_amount,
           CASE WHEN r.sls_price IS NULL OR r.sls_price <= 0
                THEN CAST(trunc(r.sls_sales / nullif(r.sls_quantity, 0)) AS INTEGER) ELSE r.sls_price END AS new_price,
           CASE WHEN r.sls_sales IS NULL THEN 'missing' WHEN r.sls_sales <= 0 THEN 'not_positive'
                WHEN r.sls_sales != r.sls_quantity * abs(r.sls_price) THEN 'inconsistent' END AS amount_reason,
           CASE WHEN r.sls_price IS NULL THEN 'missing' WHEN r.sls_price <= 0 THEN 'not_positive' END AS price_reason
    FROM crm_sales_details r
),
u AS (
    SELECT 'amount' AS field, amount_reason AS reason, raw_amount AS raw, new_amount AS new FROM b WHERE amount_reason IS NOT NULL
    UNION ALL SELECT 'price', price_reason, raw_price, new_price FROM b WHERE price_reason IS NOT NULL
)
SELECT field, reason, count(*) AS lines, count(*) FILTER (WHERE new IS NULL) AS unresolved,
       CAST(coalesce(sum(CAST(new AS BIGINT) - raw), 0) AS BIGINT) AS delta_amount
FROM u GROUP BY 1, 2
"""

PRODUCT_INTERVAL_ANOMALIES_SQL = """
WITH d AS (
    SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date,
           CAST(lead(prd_start_dt) OVER (
               PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
                        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS DATE) - 1 AS derived_end,
           CAST(prd_end_dt AS DATE) AS delivered_end
    FROM crm_prd_info
),
i AS (
    SELECT *, CASE WHEN derived_end < start_date THEN 'empty_interval' WHEN prd_key IS NULL THEN 'null_key'
                   WHEN delivered_end IS DISTINCT FROM derived_end THEN 'end_mismatch' END AS issue
    FROM d
)
SELECT prd_id, prd_key, issue, start_date, derived_end, delivered_end FROM i WHERE issue IS NOT NULL
"""


def _profile_sql() -> str:
    from strata.config import BRONZE_SCHEMAS
    parts = []
    for table, schema in BRONZE_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            if isinstance(f.dataType, T.TimestampNTZType):
                text = c
                lo, hi = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')"
            elif isinstance(f.dataType, T.DateType):
                text = f"strftime({c}, '%Y-%m-%d')"
                lo, hi = f"strftime(min({c}), '%Y-%m-%d')", f"strftime(max({c}), '%Y-%m-%d')"
            else:
                text = f"CAST({c} AS VARCHAR)"
                lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
            blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if isinstance(f.dataType, T.StringType) else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
                f"CAST({blanks} AS BIGINT) AS blanks, count(DISTINCT {text}) AS distinct_values, {lo} AS min_value, "
                f"{hi} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def _unknown_codes_sql() -> str:
    parts = []
    for table, column, codes in DECODED_COLUMNS:
        listed = ", ".join(f"'{c}'" for c in codes)
        parts.append(
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, count(*) AS rows "
            f"FROM {table} WHERE {column} IS NULL OR upper(trim({column}, ' ')) NOT IN ({listed}) GROUP BY {column}")
    return "\nUNION ALL\n".join(parts)


UNKNOWN_CODES_SQL = _unknown_codes_sql()
