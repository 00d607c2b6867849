"""Queries that run each corpus operator on the ``documents``, ``pages`` or ``embeddings`` table."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.batches import text_or_empty
from fundloom.llm.bpe import Tokenizer, to_id_arrays
from fundloom.llm.collocations import mine_collocations
from fundloom.llm.embedding_dedup import cluster_duplicate_embeddings
from fundloom.llm.html_extraction import extract_main_text
from fundloom.llm.jaccard_join import cluster_near_duplicates
from fundloom.llm.language_id import fit_language_model, identify_languages
from fundloom.llm.lm_scoring import score_documents
from fundloom.llm.mixing import mix_sources
from fundloom.llm.packing import pack_sequences
from fundloom.llm.quality import fit_quality_model, score_quality
from fundloom.llm.substring_dedup import remove_repeated_passages
from fundloom.llm.whitening import fit_whitening, whiten
from fundloom.llm.words import WHITESPACE_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"

# Mixture weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return Tokenizer(spark, path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def held_out(num_folds: int) -> Column:
    """Flag the documents in the one fold out of ``num_folds`` that is excluded from training."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> 1").alias("held_out")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), WHITESPACE_PATTERN, " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in to_id_arrays(id_lists)
        ]
        return pa.array(digests, pa.string())

    tokenizer = load_tokenizer(spark, tokenizer_path)
    return tokenizer.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decoded("ids"), 256).alias("decoded_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_texts(docs, load_tokenizer(spark, tokenizer_path))


def pack_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents and pack them into sequences by token count."""
    return pack_sequences(
        tokenizer.encode(docs).select("doc_id", F.size("ids").alias("n_tokens"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and are linked by a cosine similarity of at least 0.98."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result, training on ``labels``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 80% of the documents."""
    scores_df = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(5)
    )
    return scores_df.select("doc_id", held_out(5), *scores_df.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(3)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(3), "lang_pred", "score"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases in each language."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's whitened coordinates on the top 16 principal components.

    ``deviation`` is null if it overflows a long; ``whiten`` itself returns 38 digits.
    """
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings_df)
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    coordinates_df = whiten(embeddings_df, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return coordinates_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained_variance, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a source mixture as large as the input."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, SOURCE_WEIGHTS).per_document()
