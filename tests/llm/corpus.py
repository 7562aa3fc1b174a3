"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.session import create_small_df
from tests.support import get_data_folder

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "start",
    "bytes",
    "digest",
    "version",
    "scores",
    "shard",
    "id_hash",
    "token",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "b",
    " two  spaces,   three\n\nand\tmore \n \n end ",
    "It's John's; they've 12,345.60 EUR!? 'tis a.b,c:d",
    "no\u00a0 \u00a0break \u2003 wide\u3000 \u0085 x \x1f y",
    "Ünïcödé e\u0301 \u0301 ΟΔΟΣ. İstanbul Привет, мир 漢字 かな 🙂🙂 \x00 \r\n",
    "before \n <|endoftext|> after<|endoftext|>. <s> </s> <unk> <0x41>",
    " " * 53 + "indented" + " " * 15 + "." * 40,
    "x" * 3000,
]


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words varied enough that no two texts share a phrase by chance."""
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    lengths = rng.choices([2, 3, 5, 8, 9, 17], k=num_words)
    return " ".join("".join(rng.choices(letters, k=length)) for length in lengths)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of IDs and texts, plus conflicting, dotted and map-typed columns."""
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("id"), "doc_id")}
    )


def preserves_extra_columns(rows: list) -> bool:
    intact = all(
        row[name] == name for row in rows for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    return intact and all(row.tags == {"id": row.doc_id} for row in rows)


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{table}.parquet").to_pylist()


def decode_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
