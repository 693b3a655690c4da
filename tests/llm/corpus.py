"""Small made-up documents for the corpus tests: prose, copies, empty and NULL texts, ties and long texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
SYLLABLES = "ba be bi bo du fa fe ga ha in jo ka la me no or pa ra se ti un va we zo".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def made_texts(seed: int = 5) -> list[str | None]:
    """Texts of every odd kind, with exact and near copies and shared passages."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.choice([3, 12, 60, 150])) for _ in range(30)]
    passage = prose(rng, 60)
    shared = [f"{prose(rng, 40)}\n{passage} {prose(rng, 30)}" for _ in range(6)]
    near = []
    for text in plain[:12]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, None, "", " \t\n", "one", "ONE", "x" * 9000, "É é x y\u0085z", "a b c d", "A b  c\nd", "$$$ ### ***", prose(rng, 6000)]
    lines = ["\n".join(["the same line again"] * 20 + [prose(rng, 30)])]
    copies = plain[:8] * 3 + [plain[9].upper(), plain[9]]
    return [*plain, *shared, *near, *odd, *lines, *copies]


def documents(spark: SparkSession, texts: list[str | None], partitions: int = 3) -> DataFrame:
    """A documents table in mixed order, with an extra column whose name operators also use."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
