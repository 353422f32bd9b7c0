"""Small synthetic corpora, including edge cases that every operator must handle."""

import math
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "ids",
    "block",
    "score",
    "start",
    "digest",
    "salt",
    "kept",
    "row",
    "c0",
    "a.b",
]

# Synthetic texts covering unusual whitespace, Unicode scripts, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "  Leading and  trailing \n\n",
    "It's we'll THEY'RE 'tis 12345 3.14\r\n",
    "no\u00a0break\u00a0 \u2003 wide\u3000 space\u0085 \x1c\x00 end",
    "Straße ÉCOLE İstanbul 日本語のテキスト 🦀🦀 e\u0301",
    "before<|endoftext|>after  <|endoftext|> <|endoftext",
    "a" * 3000,
    " " * 700 + "b" + "\n" * 700,
    "same " * 400,
]

# `(vec_id, embedding, label)` rows whose vectors are invalid for every operator.
INVALID_VECTORS = [
    (9000, None, 0),
    (9001, [1.0, None], 0),
    (9002, [math.nan, 1.0], 0),
    (9003, [1.0, -math.inf], 0),
]


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate reproducible text of `num_words` random words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_edge_case_rows(long_doc_words: int = 200_000) -> list[tuple]:
    """Return `(doc_id, text)` edge cases, including long text and null, negative and duplicate ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, random_text(long_doc_words, seed=2000)),
        *[(2001, random_text(60, seed=2001))] * 2,
        (2002, random_text(60, seed=2002)),
        (2002, random_text(70, seed=2003)),
        (None, random_text(60, seed=2001)),
        (None, None),
        (-(2**62), random_text(30, seed=2004)),
    ]


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows and add `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table))


def make_embeddings_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `(vec_id, embedding, label)` rows and add `CONFLICTING_COLUMNS`."""
    schema = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "label": "int32"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table))


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_input_dirs(rows: DataFrame) -> set[Path]:
    return {Path(uri.removeprefix("file://")).parent for uri in rows.inputFiles()}
