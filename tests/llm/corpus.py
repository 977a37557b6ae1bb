"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row digest size hash score rank ranks spans found count budget target threshold passes
    component node label chunks ids part shard block place keep_id prefix weight copies
""".split()


def make_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Build a DataFrame, null-padding short rows and adding columns to expose name collisions."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in schema.names
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def random_text(
    rng: random.Random, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(word_count)
    )


def edited(rng: random.Random, text: str, edit_count: int) -> str:
    words = text.split(" ")
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
