"""Helpers for building small test corpora. All text and values are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.session import create_local_df
from tests.support import executed_plan

# Column names used by the operators themselves, for testing name collisions.
CLASHING_COLUMNS = (
    "id version size count score lang_pred first row at new start end value kind number offset "
    "sequence_id pool host path rule links verdict vector rank component_id n_tokens token_tree "
    "token_ids features probability prediction is_query home block"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "12 345",
    "…",
    "a\x00b",
    "𝒳 😀 é",
    "<|endoftext|>",
    "x" * 50_000,
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a `doc_id, text, lang, source` DataFrame, padding omitted fields with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_df(
        spark, padded_rows, "doc_id long, text string, lang string, source string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the columns that operators add."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def words(
    count: int, seed: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> list[str]:
    """Generate `count` random words of two to five syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, *syllables: str) -> str:
    """Generate a string of `count` space-separated random words."""
    return " ".join(words(count, seed, *syllables))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains only built-in operators."""
    plan = executed_plan(df)
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow")), plan
