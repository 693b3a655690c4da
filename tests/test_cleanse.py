"""Hand-worked cases for the cleansing expressions and the silver rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.plans import silver


def test_amount_and_price_repair(spark):
    # (amount, quantity, price) -> (amount out, price out); both repairs read the raw values.
    cases = [
        (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (0, 2, 10, 20, 10), (-20, 2, 10, 20, 10),
        (25, 2, 10, 20, 10), (20, 2, -10, 20, 10), (25, 2, None, 25, 12), (50, 2, 0, 0, 25),
        (50, 2, -10, 20, 25), (None, 2, -10, 20, None), (-7, 2, None, None, -3), (20, 0, None, 20, None),
        (20, 0, 10, 0, 10), (20, None, 10, 20, 10), (20, -2, 10, -20, 10), (None, 2, None, None, None),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "a int, q int, p int")
    got = df.select(C.repair_amount("a", "q", "p").alias("a2"), C.derive_price("a", "q", "p").alias("p2"),
                    "a", "q", "p").collect()
    want = {(c[0], c[1], c[2]): (c[3], c[4]) for c in cases}
    assert {(r.a, r.q, r.p): (r.a2, r.p2) for r in got} == want


def test_code_decoding(spark):
    df = spark.createDataFrame([("M",), (" f",), ("m ",), ("S",), (None,), ("Female",), ("",)], "c string")
    out = {r.c: r.d for r in df.select("c", C.decode("c", C.CRM_CODE_LABELS).alias("d")).collect()}
    assert out == {"M": "Male", " f": "FEMALE", "m ": "Male", "S": "N/A", None: "N/A", "Female": "N/A", "": "N/A"}
    lines = spark.createDataFrame([("m",), ("R ",), ("s",), ("T",), ("X",)], "c string")
    out = {r.c: r.d for r in lines.select("c", C.decode("c", C.PRODUCT_LINE_LABELS).alias("d")).collect()}
    assert out == {"m": "mountain", "R ": "Road", "s": "Sales", "T": "Touring", "X": "N/A"}


def test_gender_synonyms_and_countries(spark):
    gen = spark.createDataFrame([("F",), (" female ",), ("MALE",), ("U",), (None,), ("f",)], "g string")
    out = {r.g: r.x for r in gen.select("g", C.map_synonyms("g", C.ERP_GENDER_SPELLINGS).alias("x")).collect()}
    assert out == {"F": "Female", " female ": "Female", "MALE": "Male", "U": "N/A", None: "N/A", "f": "Female"}
    cn = spark.createDataFrame([(" de ",), ("USA",), ("us",), (" ",), (None,), (" France ",), ("Österreich",)], "c string")
    out = {r.c: r.x for r in cn.select("c", C.standardize("c", C.COUNTRY_CODE_NAMES, C.COUNTRY_MISSING).alias("x")).collect()}
    assert out == {" de ": "Germany", "USA": "United States", "us": "United States", " ": "n/a", None: "n/a",
                   " France ": "France", "Österreich": "Österreich"}


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" Ann ",), (" ",), ("Bo\t",), (None,)], "n string")
    out = {r.n: r.t for r in df.select("n", C.trim_spaces("n").alias("t")).collect()}
    assert out == {" Ann ": "Ann", " ": "", "Bo\t": "Bo\t", None: None}


def test_composite_key_split(spark):
    df = spark.createDataFrame([("EC-01-PR-7",), ("A-B",), (None,)], "k string")
    got = {r.k: (r.c, r.p) for r in df.select("k", C.category_id("k").alias("c"), C.product_number("k").alias("p")).collect()}
    assert got == {"EC-01-PR-7": ("EC_01", "PR-7"), "A-B": ("A_B", ""), None: (None, None)}


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (202401011,), (None,), (20230229,), (-2024011,), (20241301,)],
                               "d int")
    got = {r.d: r.x for r in df.select("d", C.parse_int_date("d").alias("x")).collect()}
    assert got == {20240229: dt.date(2024, 2, 29), 0: None, 1234: None, 202401011: None, None: None,
                   20230229: None, -2024011: None, 20241301: None}


def test_key_conforming(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), ("NASNAS1",), (" NAS1",), ("C-U-1",)], "k string")
    got = {r.k: (r.a, r.b) for r in df.select("k", C.strip_prefix("k", "NAS").alias("a"),
                                              C.strip_chars("k", "-").alias("b")).collect()}
    assert got["NASCU1"][0] == "CU1" and got["nasCU1"][0] == "CU1" and got["CU1"][0] == "CU1"
    assert got["NASNAS1"][0] == "NAS1" and got[" NAS1"][0] == " NAS1"
    assert got["C-U-1"][1] == "CU1"


def test_future_birth_dates(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 2),), (dt.date(2026, 1, 1),), (dt.date(1900, 1, 1),)], "b date")
    got = [r.x for r in df.select(C.null_after("b", F.lit("2026-01-01").cast("date")).alias("x")).orderBy("b").collect()]
    assert got == [dt.date(1900, 1, 1), dt.date(2026, 1, 1), None]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "p string, f string")
    assert [r.x for r in df.select(C.prefer_source("p", "f").alias("x")).collect()] == ["Male", "Female", "N/A"]


def test_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
                                (dt.date(1990, 6, 15), dt.date(2020, 6, 15))], "b date, o date")
    assert [r.y for r in df.select(C.whole_years("b", "o").alias("y")).collect()] == [0, 1, 30]


def test_newest_customer_record(spark):
    # One id dated January, February and NULL keeps February; two NULL ids give one row.
    raw = spark.createDataFrame([
        (7, "CU7", "a", "x", "M", "F", dt.date(2024, 1, 1)),
        (7, "CU7", "b", "x", "M", "F", dt.date(2024, 2, 1)),
        (7, "CU7", "c", "x", "M", "F", None),
        (None, "CU8", "d", "x", "S", "M", dt.date(2024, 1, 1)),
        (None, "CU9", "e", "x", "S", "M", dt.date(2024, 1, 1)),
    ], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, "
       "cst_gndr string, cst_create_date date")
    rows = {r.cst_id: r for r in silver.silver_customers(raw).collect()}
    assert len(rows) == 2 and rows[7].cst_firstname == "b" and rows[None].cst_key == "CU8"


def test_validity_intervals(spark):
    # Starts 2023-01-01 and 2024-03-01 end 2024-02-29 and NULL; another category prefix is another history.
    raw = spark.createDataFrame([
        (1, "CA-01-PR-1", "n", 10, "M", dt.datetime(2023, 1, 1, 8, 30), None),
        (2, "CA-01-PR-1", "n", 11, "M", dt.datetime(2024, 3, 1), None),
        (3, "XB-02-PR-1", "n", 12, "M", dt.datetime(2023, 6, 1), None),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt timestamp_ntz, "
       "prd_end_dt timestamp_ntz")
    got = {r.prd_id: (r.prd_start_dt, r.prd_end_dt) for r in silver.silver_products(raw).collect()}
    assert got == {1: (dt.date(2023, 1, 1), dt.date(2024, 2, 29)), 2: (dt.date(2024, 3, 1), None),
                   3: (dt.date(2023, 6, 1), None)}
