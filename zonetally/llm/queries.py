"""Predefined jobs that run each operator with production settings over a full table in a data directory."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetally.llm.backoff import backoff_scores
from zonetally.llm.decontamination import benchmark_overlap
from zonetally.llm.documents import load_texts
from zonetally.llm.jaccard import near_duplicates
from zonetally.llm.lexical_search import search
from zonetally.llm.mixing import Mixture, Weights, mix
from zonetally.llm.quality import assess_quality
from zonetally.llm.sharding import write_shards
from zonetally.llm.site_templates import extract_main_text
from zonetally.llm.token_counts import length_histogram
from zonetally.llm.token_files import read_token_files, write_token_files
from zonetally.llm.tokenizer import default_tokenizer_file
from zonetally.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from zonetally.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from zonetally.llm.url_labels import url_labels
from zonetally.llm.vector_codes import (
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from zonetally.runtime import materialize, new_temp_path
from zonetally.sources.tables import load_table

EOS_TOKEN_ID = 2
N_SHARDS = 16
TOXICITY_CUTOFF = 0.7

SOURCES_BY_DOMAIN = {
    "books": ("src10", "src11", "src12", "src13"),
    "encyclopedias": ("src14", "src15", "src16"),
    "forums": ("src17", "src18", "src19"),
}
MIXTURE = Mixture(
    domain_of_source={
        source: domain
        for domain, sources in SOURCES_BY_DOMAIN.items()
        for source in sources
    },
    default_domain="web",
    domains=Weights({"web": 50, "books": 20, "encyclopedias": 20, "forums": 10}),
    languages=Weights({"en": 52, "de": 16, "fr": 16, "es": 16}, others=1),
    max_epochs=3,
)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for the training mixture, with one row for each epoch that includes a document."""
    return mix(load_texts(spark, data_dir), MIXTURE)


def packed_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as Simple-8b token files, read them back and return each document's offset and checksum."""
    output_path = out_dir or new_temp_path(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir, "documents"),
        output_path,
        default_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as contiguous shards balanced by byte size and return a manifest of their contents."""
    shards_df = write_shards(
        load_table(spark, data_dir, "documents"),
        N_SHARDS,
        out_dir or new_temp_path(spark, "shards"),
    )
    return shards_df.selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a leave-one-out trigram model."""
    return backoff_scores(load_texts(spark, data_dir)).drop("digest")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates(load_texts(spark, data_dir)).drop("digest")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on a small table of labelled URLs."""
    pages_df = load_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages_df, train_url_model(url_labels(spark, data_dir)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = load_texts(spark, data_dir)
    scored_df = with_toxicity(docs, fit_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_CUTOFF).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matching item ids."""
    return benchmark_overlap(
        load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and divergence from its language's baseline."""
    return assess_quality(load_texts(spark, data_dir)).drop("digest")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report how much a context window of each length would retain."""
    return length_histogram(load_texts(spark, data_dir), default_tokenizer_file())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template."""
    texts_df = extract_main_text(
        load_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 16 codebook indexes and report the error per vector and per label."""
    vectors_df = load_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors_df)
    encoded_df = materialize(
        encode_vectors(vectors_df, codebooks).select("vec_id", "label", "code", "error")
    )
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return with_label_errors(encoded_df).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return search(load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark"))


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third for evaluation."""
    return train_toxicity_model(
        docs, load_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
