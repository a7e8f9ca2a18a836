"""Small test corpora and related helpers. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ne", "ßü", "tra", "vo", "zé", "pu", "ri", "世", "sho"]

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "row",
    "count",
    "salt",
    "size",
    "score",
    "chunk",
    "IDS",
    "a.b",
    "n_rows",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, duplicates, overlaps, repeats and a long text."""
    shared_passage = generate_text(100, 70)
    duplicate_text = generate_text(101, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text.replace(" ", "\n", 3) + " tail"),
        (7, f"{generate_text(1, 33)} {shared_passage} {generate_text(2, 61)}"),
        (-8, f"{generate_text(3, 7)}  {shared_passage}\t{generate_text(4, 9)} "),
        (9, f"{generate_text(5, 60)} | {generate_text(5, 60)}"),
        (10, "la " * 400),
        (11, "x" * 201),
        (12, generate_text(6, 80)),
        (12, generate_text(7, 80)),
        (None, generate_text(8, 90)),
        (None, f"{generate_text(8, 90)} {generate_text(6, 80)}"),
        (None, None),
        (13, "It's <|endoftext|> 12 345 ... \0 ▁a  b　c 🙂🙂 <s> WE'LL  \n\n end "),
        (14, f"{generate_text(9, 40_000)} {shared_passage}"),
    ]


def documents(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows`` and add the ``CONFLICTING_COLUMNS``."""
    fields = [field.split() for field in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, (name, _) in enumerate(fields)}
    )
    docs_df = spark.createDataFrame(table, schema).repartition(3)
    return docs_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples in a deterministic order."""
    rows = df.select(*columns).toArrow().to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls into a deterministic order."""
    return sorted(rows, key=repr)


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def assert_preserves_other_columns(df: DataFrame, *replaced_cols: str) -> None:
    """Assert that the conflicting columns are unchanged, except those the operator replaces."""
    preserved_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if name.lower() not in replaced_cols
    ]
    assert set(df.select(F.array_distinct(F.array(*preserved_cols))).first()[0]) == {
        "mine"
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))
