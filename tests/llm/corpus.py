"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    component content copies count digest firsts hash held_out item_id kept kind label lang_pred
    length licenses n_words node offset own predicted row score set shard size text_key word
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate `count` random words, grouped into eight-word sentences."""
    word_list = words(count, seed)
    return " ".join(
        " ".join(word_list[n : n + 8]).capitalize() + "." for n in range(0, count, 8)
    )


LONG_TEXT = prose(170_000, "long")
DUPLICATE_TEXT = prose(64, "twice")

# Covers null IDs and texts, blank and very long texts, and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    (None, prose(40, "unnamed")),
    (None, DUPLICATE_TEXT),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (6, prose(40, "one")),
    (6, prose(40, "other")),
    (7, DUPLICATE_TEXT),
    (8, "x" * 3000),
    (-9, "Größe\N{NO-BREAK SPACE}병원 \N{AMBULANCE}\0 ÉTÉ"),
    (2**62, "Word"),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from `(doc_id, text)` rows, adding null `lang` and `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return df.withColumns(
        {"lang": F.lit(None).cast("string")}
        | {n: F.lit(n) for n in CONFLICTING_COLUMNS}
    )


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def normalize_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by `repr`, for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def ascii_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return normalize_rows(conn.sql(sql).fetchall())
