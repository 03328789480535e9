"""Queries built on the corpus operators. Each takes a session and a folder of Parquet tables and reads a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import mtree
from stallwise.llm.bpe import BytePairCodec
from stallwise.llm.exact_dedup import find_exact_duplicates
from stallwise.llm.language import fit_language_model, with_language
from stallwise.llm.mixing import Mixture
from stallwise.llm.quality import fit_quality_model, with_quality
from stallwise.llm.simhash import find_near_duplicates
from stallwise.llm.token_files import write_token_files
from stallwise.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, with_url_verdict
from stallwise.llm.words import TOKEN_ID_DTYPE, resolve_tokenizer_path
from stallwise.session import new_run_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
DEFAULT_MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_repeats=3)
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    pages = with_url_verdict(_table(spark, folder, "pages"), RuleTrie(URL_RULES))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by SimHash, using three-word shingles and a maximum Hamming distance of 2."""
    return find_near_duplicates(
        _table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", _in_fold(2, 4))
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. The labels of a third of the documents are held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(docs, _table(spark, folder, "labels").filter(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner product matches for every twentieth embedding, with vectors quantized to steps of 1/64."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", mtree.quantize("embedding", 64).alias("vector")
    )
    return mtree.search_top_k(
        mtree.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Apply the word tokenizer. Return `doc_id`, `token_ids`, `n_tokens` and digests of the ids and decoded text."""
    codec = BytePairCodec(
        docs.sparkSession, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    )
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        (F.length("coded.token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return the digests of both results."""
    return tokenize_documents(
        _table(spark, folder, "documents"), tokenizer_folder
    ).drop("token_ids")


def token_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents as token files in `target`, then read back each one's offset, token count and checksum."""
    target = target or new_run_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_folder)
    stored_docs = write_token_files(
        _table(spark, folder, "documents"), target, tokenizer_path, end_id=0
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a corpus-sized mixture, with source weights cycling through 5, 2 and 1 and at most three repeats."""
    return DEFAULT_MIXTURE.plan(_table(spark, folder, "documents"))
