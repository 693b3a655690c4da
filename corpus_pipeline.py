"""From raw documents to packed training sequences.

Low-quality documents go first, as that is cheapest; then exact copies, then near copies, so that
later stages see each text once; personal data is masked before texts become tokens. Each stage is
written as Parquet and read back as the input of the next.

    python corpus_pipeline.py /data/corpus /data/packed
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from strata.llm.encoding import default_tokenizer
from strata.llm.identity import drop_exact_duplicates
from strata.llm.near_copies import drop_near_copies
from strata.llm.packing import pack_documents
from strata.llm.personal import mask_personal_data
from strata.llm.quality import drop_low_quality
from strata.llm.storage import stored
from strata.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return drop_low_quality(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for A-Z in lower or upper case, the one with the largest doc_id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts linked by four fifths of common shingles, the one with the smallest doc_id."""
    return drop_near_copies(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with their places in sequences of 4096."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
