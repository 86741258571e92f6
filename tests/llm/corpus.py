"""Helpers for building small test corpora. All words and languages are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import AS_ON_A_CLUSTER, make_df, collect_records
from touchloom.llm.distribute import LINKS_PER_TASK

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"

LARGE_GRAPH_CONF = AS_ON_A_CLUSTER | {LINKS_PER_TASK: 0}

SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu", "ra", "n"],
    "lé": ["lé", "ou", "ai", "ch", "re", "n"],
    "zы": ["zы", "gr", "ov", "sk", "ra", "j"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!",
    "a",
    "One TWO three",
    "ÉCOLE école wide spaces \x00 nul \x1f\U0001f600",
    "x" * 70_000,
    "again and " * 20_000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 10 + [". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_shingles(words: list[bytes], width: int = 5) -> list[tuple]:
    starts = range(max(len(words) - width, 0) + bool(words))
    return [tuple(words[start : start + width]) for start in starts]


def documents(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)``."""
    return make_df(spark, list(rows), DOCUMENT_SCHEMA).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        dict.fromkeys(["id", "size", "row", "a.b", *names], F.lit("mine"))
    )


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_records(df)}


def compute_component_ids(ids, edges) -> dict:
    labels = {id_: id_ for id_ in ids}
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                id_: low if label == high else label for id_, label in labels.items()
            }
    return labels
