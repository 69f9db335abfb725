"""Synthetic texts and shared helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.rows import make_df

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "!!! ???", "Ünï çødé 😀 glued", "a\x00b"]

# Korean, Russian, Japanese and Finnish.
FOREIGN_TEXTS = [
    "오늘 저녁에는 가족과 함께 농구 경기를 보러 체육관에 갑니다.",
    "Сегодня вечером мы всей семьёй идём смотреть баскетбольный матч.",
    "今夜は家族と一緒にバスケットボールの試合を見に行きます。",
    "Tänä iltana menemme koko perheen kanssa katsomaan koripallo-ottelua kaupungin uuteen urheiluhalliin.",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[generate_text(rng, 1)], [], [words[pos], generate_text(rng, 1)]]
        )
    return " ".join(words)


def create_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows), "a key is repeated"
    return {row[id_col]: row for row in rows}


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
