"""Document keys for operators that process only the text and join their results back.

A row's join key is its ``id`` plus ``tag``, a hash of its text. Rows with a duplicate or null
``doc_id`` therefore still get their own results, while rows with the same id and text share one.
A null id is replaced with the maximum long value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.schema import require_columns

KEY_COLUMNS = ["id", "tag"]
MISSING_ID = 2**63 - 1

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Skew threshold: up to this many rows per id can go to one task without pre-aggregation.
MAX_ROWS_PER_ID = 64


def key_columns(*extra_hash_cols: str) -> list[Column]:
    """Return the ``id`` and ``tag`` expressions that form a document's join key."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("id"),
        F.xxhash64("text", *extra_hash_cols).alias("tag"),
    ]


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and ``text``, limiting rows per key so grouping by it is not skewed.

    If any id exceeds ``MAX_ROWS_PER_ID`` rows, duplicate rows are combined on the map side. Two
    copies of each are kept, which is enough to detect that the text is duplicated.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    texts = docs.select(*key_columns(), F.col("text").cast("string"))
    if (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_ID)
        .isEmpty()
    ):
        return texts
    return expand_to_at_most_two_copies(texts.groupBy(*texts.columns).count(), "count")


def expand_to_at_most_two_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, capped at two, and drop that column."""
    copies = F.array_repeat(F.lit(0), F.least(count_col, F.lit(2)).cast("int"))
    return df.withColumn(count_col, F.explode(copies)).drop(count_col)


def select_keyed_rows(docs: DataFrame, *extra_hash_cols: str) -> DataFrame:
    """Select the join key and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*key_columns(*extra_hash_cols), F.struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per key.

    The results grow with the corpus and are many times larger in memory than in storage, so a
    sort-merge hint prevents a broadcast even when their estimated size is small.
    """
    result_cols = [name for name in results.columns if name not in KEY_COLUMNS]
    joined = select_keyed_rows(docs.drop(*result_cols)).join(
        results.hint("merge"), KEY_COLUMNS, "left"
    )
    return joined.select("row.*", *result_cols)
