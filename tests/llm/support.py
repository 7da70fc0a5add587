"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' internal columns, plus one that needs quoting.
EXTRA_COLUMNS = ("doc", "digest", "held", "others", "words", "count", "start", "a.b`c")


def make_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "".join(
        "bdfklmnprs"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty, blank and very long texts, and a duplicate row and id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (None, None),
        (None, make_text(9004, 60)),
        (9005, make_text(9005, 30_000) + "."),
        (9006, make_text(9006, 60)),
        (9006, make_text(9006, 60)),
        (9007, make_text(9007, 40)),
        (9007, make_text(9008, 40)),
        (-1, "Ünï cödé İ K 😀 \x00 \x1c   ΑΣ."),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *colliding_columns: str, **columns: list
) -> DataFrame:
    """Build ``(doc_id, text)`` rows with a row ``number`` and passthrough columns set to ``mine``."""
    arrays = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "number": pa.array(range(len(rows)), pa.int64()),
    }
    extra_columns = {
        name: ["mine"] * len(rows) for name in (*EXTRA_COLUMNS, *colliding_columns)
    } | columns
    arrays |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(2)


def collect_in_input_order(df: DataFrame) -> list[dict]:
    """Collect rows in input order and assert that the passthrough columns are unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["number"])
    assert all(row[name] == "mine" for row in rows for name in EXTRA_COLUMNS)
    return rows


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()
