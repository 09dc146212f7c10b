"""Queries that run each operator on a full table from the input directory, using the recipe's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from wardlake.llm import recipe
from wardlake.llm.batches import as_bytes
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.embedding_dedup import find_embedding_groups
from wardlake.llm.html_extraction import extract_main_text
from wardlake.llm.language_id import fit_language_model, identify_languages
from wardlake.llm.mixing import plan_mix
from wardlake.llm.quality import fit_quality_model, score_quality
from wardlake.llm.secret_model import fit_secret_model, generate_labelled_samples
from wardlake.llm.secret_scan import RANDOM_KIND, scan_secrets
from wardlake.llm.sharding import assign_shards, write_shards
from wardlake.llm.simhash import find_simhash_groups
from wardlake.llm.url_filter import classify_urls, label_pages, build_rule_table
from wardlake.session import new_scratch_path
from wardlake.sources.inputs import load


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, comparing only embeddings with the same label."""
    return find_embedding_groups(
        load(spark, data_dir, "embeddings"), recipe.MIN_COSINE, block_column="label"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by byte size, and return a manifest with per-document checksums."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(
        assign_shards(documents, recipe.NUM_SHARDS), new_scratch_path(spark)
    ).select(
        "doc_id",
        "size",
        crc32(as_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only key-based sharding can predict a row's shard after another shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = load(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    planned = plan_mix(documents, recipe.build_mix_config(documents))
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and report each one's best-covered benchmark item, coverage and matched spans."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    top_overlap = get("overlaps", 0)
    return contamination.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("bigint").alias("n_items"),
        top_overlap["item_id"].alias("item_id"),
        zeroifnull(top_overlap["coverage"]).alias("coverage"),
        _format_spans(top_overlap["tiles"], "start", "end").alias("tiles"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the labels of the 20% ``held_out`` split from training."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model, threshold=recipe.MIN_QUALITY)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_groups(
        load(spark, data_dir, "documents"), **recipe.SIMHASH_PARAMS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with per-rule counts and a digest of the rules' full-match spans."""
    documents = load(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    model = fit_secret_model(generate_labelled_samples(documents))
    return scan_secrets(documents, model, rules=recipe.REPORTED_SECRET_RULES).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in recipe.REPORTED_SECRET_RULES),
        sha2(_format_spans(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the recipe's rules, falling back to host reputation from the crawl."""
    pages = load(spark, data_dir, "pages")
    return classify_urls(
        pages, label_pages(pages), build_rule_table(spark, recipe.URL_RULES)
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(as_bytes("doc_id")) % num_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
    )
