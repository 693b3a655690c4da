"""Run parameters and the typed schemas of the six source tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The load time stamped on every silver row and used as "today" for birth-date
# checks. It is a parameter so that reruns are reproducible.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# Reports that measure ages or recency use this date unless told otherwise.
DEFAULT_REPORT_DATE = "2026-01-01"


def as_of_text(as_of: str | datetime | date) -> str:
    """Normalise an as_of value to 'yyyy-MM-dd HH:mm:ss' text."""
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    text = str(as_of).strip()
    return text if len(text) > 10 else text + " 00:00:00"


def as_of_timestamp(as_of: str | datetime | date) -> Column:
    """The as_of instant as a TIMESTAMP_NTZ literal (no time zone involved)."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | datetime | date) -> Column:
    """The calendar date of as_of as a DATE literal."""
    return F.lit(as_of_text(as_of)[:10]).cast("date")


# Output conventions of the gold layer.
# STANDARD: product keys bound by name, the fact takes each product's latest version and carries
# the customer key, columns named customer_key and gender.
# AS_WRITTEN: the original warehouse's output for parity checks: silver stores the category id in
# prd_key and the product number in cat_id, the fact joins every version of a product number and
# has no customer key, and the customer dimension names its columns "key number" and NEW_GEN.
STANDARD, AS_WRITTEN = "standard", "as_written"
PRESETS = (STANDARD, AS_WRITTEN)


@dataclass(frozen=True)
class RunConfig:
    """Parameters shared by one warehouse run."""

    as_of: str = DEFAULT_AS_OF
    max_rejects: int | None = 10  # of one source; None loads it whatever is rejected
    preset: str = STANDARD

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_of_text(self.as_of))
        if self.preset not in PRESETS:
            raise ValueError(f"preset must be one of {PRESETS}, not {self.preset!r}")


# Layer names of the warehouse.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Source tables in load order: three CRM extracts, then three ERP extracts.
SOURCE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()

# Column order matters: delivered CSV fields bind by position.
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_material_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Delivered file-name stems and the bronze table each one feeds.
SOURCE_OF_STEM = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

# Longest text a bronze string column accepts.
MAX_TEXT_LENGTH = 50
