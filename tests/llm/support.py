"""Helpers for the corpus tests."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import create_lookup_table

# Temporary column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    "record input_0 _salt _right_host digest count host node vector key day address pattern noise blocks present "
    "wanted copy_no text_key fingerprint size a.b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns whose names collide with the operators' temporary columns."""
    return create_lookup_table(spark, list(rows), schema).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES)
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == "extra" for row in rows for name in CLASHING_NAMES)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ke mi ro su na pe lo vi du"
) -> str:
    """Generate deterministic synthetic text from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
