"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus table directory, and runs on
the full output of the previous stage. All but the last preserve the schema of ``docs``. Every stage
accepts empty input, and extra columns are passed through unchanged regardless of their names.
Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.batches import quoted_col, checkpoint_and_cleanup
from fundloom.llm.jaccard_join import drop_near_duplicates
from fundloom.llm.language_id import fit_language_model, filter_languages
from fundloom.llm.quality import fit_quality_model, filter_quality_documents
from fundloom.llm.queries import load_tokenizer, pack_texts, read_corpus_table
from fundloom.llm.substring_dedup import remove_repeated_passages


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language.

    The language model is fitted on ``lang``. If that column is entirely null, every text containing
    a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return filter_languages(docs, fit_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or classified as low quality.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    Documents with a tied classifier score are kept.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_quality_documents(docs, model)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per exact/near-duplicate cluster.

    Null and empty texts are never treated as duplicates, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents with all words removed.

    Null and empty texts are unchanged. Passages shared by duplicate rows count as repeated.
    """
    passthrough_cols = [quoted_col(name) for name in docs.columns if name != "text"]
    deduped_df = remove_repeated_passages(
        docs.select("text", F.struct(*passthrough_cols).alias("others"))
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.expr("if(n_removed > 0, length(text), others.n_chars)"),
    }
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *[
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and bin-pack all their tokens into training sequences.

    A null or empty text yields one row with no bin, and a very long text is split into chunks.
    Duplicate rows are packed individually, and ties in document length are broken by id.
    """
    return pack_texts(docs, load_tokenizer(spark))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
