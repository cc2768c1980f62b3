"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "a.b _other_0 block counts data digest dropped found hits host kept key length lines n_lines n_words "
    "node original payload row size spans start"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "Ünï ÇÖDE İ ß 漢字 😀\u00a0x\u2028y\x85z\x1cw",
    "nul\x00byte \x7f",
    "a\r\nb\r\n\r\na\r\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(seed: int, n_words: int) -> str:
    """Generate deterministic random words, long enough that different seeds give unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(4, 11)))
        for _ in range(n_words)
    )


def table(
    spark: SparkSession,
    rows: list[tuple],
    column_names: tuple[str, ...] = ("doc_id", "text"),
) -> DataFrame:
    """Build a DataFrame of ids and texts, with extra columns that collide with internal column names."""
    types = [pa.int64(), *[pa.string()] * (len(column_names) - 1)]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    df = spark.createDataFrame(pa.table(columns, list(column_names))).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: DataFrame | list) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
