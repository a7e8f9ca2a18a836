"""Five-stage pipeline that turns raw documents into token ids in training order.

Each stage takes a Spark session, the previous stage's output, and the input data directory. All
stages except the last preserve the input schema, so every intermediate result is a valid corpus.
Extra columns are passed through regardless of their names; the last stage ignores them. Every stage
processes very long texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import bpe
from gridloom.llm.language_id import drop_unidentified, fit_language_model
from gridloom.llm.mixing import build_ordered_mix
from gridloom.llm.queries import ENCODING_TOKENIZER, MIX_SETTINGS, read_documents
from gridloom.llm.simhash import drop_near_duplicates
from gridloom.llm.suffix_dedup import remove_repeated_bytes
from gridloom.llm.vocabularies import resolve_tokenizer_path
from gridloom.scratch import materialize, temporary_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are ambiguous between two corpus languages.

    The model is trained on the documents' own labels. Unlabeled documents are classified like the
    rest; if none are labeled, only texts without letters are dropped. Retained rows are unchanged,
    including duplicates. Documents with an exact tie between two languages are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest ``doc_id`` per group.

    Duplicate rows are collapsed too. Null, empty and blank texts form a single group, so one of
    them is kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars``.

    A document is dropped if its entire text is removed. Documents with no removed spans are
    unchanged, even if their text is null or empty. Duplicate rows count as repeats, so all copies
    are dropped unless their text is shorter than 200 bytes.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    n_bytes = F.octet_length("text").alias("n_bytes")
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", n_bytes, passthrough_struct)
    )
    retained_df = deduped_df.filter(
        "NOT exists(removed_spans, span -> span.end - span.start = n_bytes)"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("removed_spans") > 0, F.length("text"))
        row = row.withField("n_chars", n_chars.otherwise(F.col("row.n_chars")))
    return retained_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave sources by target weight, sampling each document zero, one or two times.

    A null source is treated as its own source, and documents with no words are never sampled.
    Duplicate rows count separately, and ties in finish time are broken by source.
    """
    return build_ordered_mix(docs, MIX_SETTINGS)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and check the round trip, treating null text as empty."""
    codec = bpe.build_codec(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))
    return bpe.encode_and_decode(docs, codec).select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    *initial_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = read_documents(spark, data_dir)
    with temporary_tables(spark) as write_temp_table:
        for _, stage in initial_stages:
            docs = write_temp_table(stage(spark, docs, data_dir))
        docs = materialize(penultimate_stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
