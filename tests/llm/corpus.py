"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
_SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "lo",
    "mü",
    "na",
    "po",
    "ri",
    "su",
    "ta",
    "vo",
]


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(partitions)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` random words with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return (
        "".join(
            word + sep for word, sep in zip(random_words(rng, num_words), separators)
        ).rstrip(", .\n")
        + "."
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_words(rng, 1)[0]
    return " ".join(words)


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_python_operator(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
