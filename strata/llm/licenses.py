"""Known licence texts found by the digest of their canonical form.

A whole text, or a whole line of it, is brought into a canonical form: lower case, equivalent
spellings, no copyright lines, no punctuation, single spaces. Its digest is then looked up among
the digests of the known licences, which are made by the same expressions. Everything is built of
SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import PREFIX

# Spellings that licence texts use for the same word, as the SPDX matching guidelines list them.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "per cent": "percent",
    "copyright holder": "copyright owner", "favour": "favor", "fulfil ": "fulfill ", "https ": "http ",
}

# Ways in which a work names its licence in one line.
NOTICES = tuple(f"{verb} {article}{{}}" for article in ("", "the ", "a ", "the terms of the ") for verb in (
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
    "This project is licensed under", "This software is licensed under", "It is licensed under",
)) + ("SPDX-License-Identifier: {}", "License: {}")
TERMS_END = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence, and is often left out


def read_licenses() -> tuple[tuple[str, str], ...]:
    """Identifiers and texts of licences: full texts, alone and under their usual headings, and notices of one line.

    ``license_texts`` holds the full texts, whose file names are the identifier and, after ``~``, the
    variant; and ``names.tsv`` with the names and headings of each licence.
    """
    folder = Path(__file__).with_name("license_texts")
    texts = [(file.stem.split("~")[0], file.read_text("utf-8")) for file in sorted(folder.glob("*.txt"))]
    texts += [(name, text[:text.index(TERMS_END)] + TERMS_END) for name, text in texts if TERMS_END in text]
    names = [line.split("\t") for line in (folder / "names.tsv").read_text("utf-8").splitlines()]
    headed = [(name, f"{heading}\n{text}") for kind, owner, heading in names if kind == "heading" for name, text in texts if name == owner]
    notices = [(name, notice.format(known)) for kind, name, known in names if kind == "name" for notice in NOTICES]
    return (*texts, *headed, *notices)


KNOWN_LICENSES = read_licenses()


def canonical(text: Column) -> Column:
    """The canonical form in which equal licences are equal texts."""
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright|\(c\)|©)[^\p{L}\n]*(?:\(c\)|©|[0-9]{4}|yyyy)"
                            r"(?:.*all(?:\s*\n\s*rights\s+|\s+rights\s*\n\s*)reserved|.*$)", " ")
    # words first get single spaces between them, as line breaks may part those of one spelling
    text = F.regexp_replace(F.concat(text, F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    text = F.replace(text, F.lit("all rights reserved "), F.lit(""))
    for other, spelling in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(spelling))
    return F.trim(text)


def known_digests(spark: SparkSession, licenses: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """Digest and license_id of every known licence text."""
    table = spark.createDataFrame(list(licenses), "license_id string, license_text string")
    return table.select(F.sha2(canonical(F.col("license_text")), 256).alias("digest"), "license_id").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, licenses: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """Licences that documents consist of or name.

    One row per doc_id and licence found: doc_id, license_id, whole_text (the document is nothing
    but the licence) and n_lines (lines that are a whole notice). Documents without any have no
    row, as have NULL and empty texts; rows that repeat a doc_id are counted together.
    """
    text, lines = PREFIX + "text", F.split("text", "\n")
    units = docs.select("doc_id", F.posexplode(F.concat(F.array("text"), lines)).alias("place", text))
    digests = units.select("doc_id", (F.col("place") == 0).alias("whole"), F.sha2(canonical(F.col(text)), 256).alias("digest"))
    found = digests.join(F.broadcast(known_digests(docs.sparkSession, licenses)), "digest")  # as many rows as licences are given
    return found.groupBy("doc_id", "license_id").agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in every whole text of the documents table."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
