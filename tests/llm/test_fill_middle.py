"""Texts rearranged for infilling, against a plain version that cuts them with a regular expression."""

import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm.fill_middle import SkipLists, fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = ["", None, "one", "  one  two ", "\n", "é ü x 漢字 😀 y", "has <P> in it", "a " * 5000, "x" * 9000, "<<S ><", "tab\tand\r\nline\n\n"]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_can_be_undone(spark):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], "extra") for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in made.collect()), key=lambda r: r[0])
    wanted = sorted(((i, *expected(i, text), text or "") for i, text, _ in rows + rows[:5]), key=lambda r: r[0])
    assert found == wanted
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_missing_id(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    assert fill_in_middle(docs.limit(0)).collect() == []
    assert fill_in_middle(docs).first()["n"] == 3


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="ab é漢\n\t", max_size=60), min_size=1, max_size=8), st.integers(2, 5), st.randoms())
def test_skip_lists_find_every_rank(texts, ratio, random):
    lists = SkipLists(pa.array(texts), ratio)
    units = [UNIT.findall(t) for t in texts]
    assert lists.units.tolist() == [len(u) for u in units]
    ranks = [random.randint(0, len(u)) for u in units]
    assert lists.points_before(pa.array(ranks).to_numpy()).tolist() == [len("".join(u[:r])) for u, r in zip(units, ranks)]
