"""Five-stage pipeline that turns raw documents into a tokenised training mix, persisting each stage's output.

Every stage takes a session, the previous stage's output and the input table directory. All but the last preserve the
input schema, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stallwise.llm.exact_dedup import drop_exact_duplicates
from stallwise.llm.language import fit_language_model, filter_by_language
from stallwise.llm.queries import DEFAULT_MIXTURE, tokenize_documents
from stallwise.llm.simhash import drop_near_duplicates
from stallwise.session import create_scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on `lang` and drop texts that are null, have no letters or lack a confident prediction.

    Predictions use only the text, so a null or incorrect `lang` does not cause a document to be dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, approaches its target word share."""
    return DEFAULT_MIXTURE.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with hashes of the ids and of the decoded text."""
    return tokenize_documents(docs)


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table and return the final stage's persisted output.

    Each stage writes Parquet to a new directory, `target/<stage name>`. Defaults to a session-scoped scratch directory.
    """
    target = target or create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
