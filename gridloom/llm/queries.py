"""Queries that run each operator over a full input table with production settings.

Results contain counts and digests instead of texts and ids, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import bm25, bpe, ranked_search
from gridloom.llm.language_id import fit_language_model, identify_language
from gridloom.llm.main_text import extract_main_text
from gridloom.llm.mixing import MixSettings, compute_mix_shares
from gridloom.llm.neighbours import nearest_neighbours
from gridloom.llm.passage_dedup import remove_repeated_passages
from gridloom.llm.simhash import group_near_duplicates
from gridloom.llm.suffix_dedup import remove_repeated_bytes
from gridloom.llm.token_counts import count_tokens
from gridloom.llm.vocabularies import resolve_tokenizer_path
from gridloom.sources.tables import get_table_path

MIX_SETTINGS = MixSettings(weights=(3, 1, 2), budget_ratio=1.5, max_epochs=2)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def _removed_span_length() -> Column:
    return F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = spark.read.parquet(get_table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    return compute_mix_shares(read_documents(spark, data_dir), MIX_SETTINGS)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicated 200-byte substrings."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("kept_bytes") + _removed_span_length()).alias("n_bytes"),
        _removed_span_length().alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "ambiguous")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context length."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    docs = read_documents(spark, data_dir).select("doc_id", "text", n_bytes)
    token_counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return token_counts.drop("text").withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-word passages seen in earlier documents."""
    irregular_whitespace = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _removed_span_length().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_id_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = read_documents(spark, data_dir)
    codec = bpe.build_codec(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    return bpe.encode_and_decode(docs, codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 BM25 matches for every 20th document, using its full text as the query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text")
    return bm25.search(bm25.build_index(docs), queries, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_documents(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return grouped.select("doc_id", hex_fingerprint, "component_id")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 documents for each benchmark item, to check for contamination."""
    items = spark.read.parquet(get_table_path(data_dir, "benchmark"))
    queries = items.selectExpr("item_id AS query_id", "text")
    index = ranked_search.build_index(
        read_documents(spark, data_dir), query_log=queries
    )
    return ranked_search.search(index, queries, k=10).withColumnRenamed(
        "query_id", "item_id"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spark.read.parquet(get_table_path(data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
