"""Predefined jobs for the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from windrow.llm.bpe import BpeTokenizer
from windrow.llm.language_id import fit_languages
from windrow.llm.mixing import Recipe, plan_mix
from windrow.llm.near_dedup import NearDedupOptions, find_near_duplicates
from windrow.llm.quality import judge_quality
from windrow.llm.search import quantize, top_k_search
from windrow.llm.substring_dedup import find_repeats
from windrow.llm.token_records import read_token_records, write_token_records
from windrow.llm.tokenizing import tokenizer_file
from windrow.llm.toxicity import score_toxicity
from windrow.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, rule_table
from windrow.session import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIX_RECIPE = Recipe(weights=(3, 1, 2), budget=1.5, epochs=2)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host trust and distrust scores."""
    return judge_urls(
        _read_parquet_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and 50-word passages that already appear in an earlier document."""
    return find_repeats(_read_parquet_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its ids and decoded text."""
    tokenizer = BpeTokenizer(spark, tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    encoded_df = tokenizer.encode(
        _read_parquet_table(spark, data_dir, "documents"), packed=True, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    embeddings = _read_parquet_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a similarity of at least 0.8."""
    options = NearDedupOptions(shingle_words=4, threshold=0.8)
    return find_near_duplicates(
        _read_parquet_table(spark, data_dir, "documents"), options
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict a language for all."""
    docs = _read_parquet_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = fit_languages(docs.filter(~is_held_out)).identify(docs)
    lang_pred = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), lang_pred, "score", "rejected"
    )


def token_record_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as token records, read them back, and return their offsets and CRCs."""
    output_path = output_dir or new_scratch_path(spark, "token-records")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    write_token_records(
        _read_parquet_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    records = read_token_records(spark, output_path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source mix for a budget of 150% of the total word count and at most two epochs."""
    return plan_mix(
        _read_parquet_table(spark, data_dir, "documents"), MIX_RECIPE
    ).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and flag outliers within each language and source."""
    quality_df = judge_quality(_read_parquet_table(spark, data_dir, "documents"))
    return quality_df.withColumn("outliers", array_join("outliers", ","))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the documents."""
    is_held_out = _in_fold(0, of=5)
    train_labels = _read_parquet_table(spark, data_dir, "labels").filter(~is_held_out)
    scores, _ = score_toxicity(
        _read_parquet_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _read_parquet_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` (CRC-32 mod ``of``). Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
