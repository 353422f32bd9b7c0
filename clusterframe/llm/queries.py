"""Predefined corpus jobs over a directory with `documents`, `labels`, `pages` and `embeddings`."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from clusterframe.llm.bpe import bpe_decode, bpe_encode, read_ranks, token_table
from clusterframe.llm.extraction import extract_main_text
from clusterframe.llm.fingerprints import simhash, with_neighbours
from clusterframe.llm.hard_negatives import build_segment_index
from clusterframe.llm.language_model import train_language_model
from clusterframe.llm.minhash import near_duplicates
from clusterframe.llm.packing import pack_documents
from clusterframe.llm.quality import train_quality_model
from clusterframe.llm.search import build_sliced_index
from clusterframe.llm.substring_dedup import remove_duplicate_spans
from clusterframe.llm.support.encoders import tokenizer_file
from clusterframe.llm.support.integers import GREATEST_LONG
from clusterframe.llm.support.skew import salted_join
from clusterframe.llm.support.tables import stored
from clusterframe.llm.token_counts import count_tokens
from clusterframe.llm.vector_codes import train_codebooks
from clusterframe.llm.vector_dedup import embedding_duplicates
from clusterframe.sources.tables import read_table

# Training sequence settings: tokenizer file, end-of-document token id and sequence length.
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Minimum predicted probability for a document to be classified as high quality.
MIN_QUALITY_SCORE = 0.3


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
    encoded = bpe_encode(read_table(spark, sf_dir, "documents"), ranks)
    return bpe_decode(encoded, token_table(spark, ranks)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six of seven folds.

    Scores decrease with text length, so use `perplexity` to compare documents.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens) AS perplexity"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 matches by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return build_sliced_index(vectors, scale=64).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings linked by cosine similarity >= 0.93."""
    return embedding_duplicates(
        read_table(spark, sf_dir, "embeddings"), 0.93, label_col="label"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a classifier trained with a fifth of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document and return a digest of the remaining words."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    # Skip single spaces: they are by far the most common whitespace and need no replacement.
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return remove_duplicate_spans(docs, window=13).select(
        "doc_id", "n_words", "n_removed", digest
    )


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on 3-word shingles."""
    return near_duplicates(
        read_table(spark, sf_dir, "documents"), 0.85, shingle_words=3
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    chunks = pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the sequence length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-quantise each embedding to four bytes and report the error per vector and per label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    codebooks = train_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1024)
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    encoded = stored(codebooks.encode(vectors, label_col="label"))
    # Wrap the join key in a struct so that null labels match each other.
    encoded = encoded.withColumn("key", struct("label"))
    total_error = least(F.sum(col("error").cast("decimal(28, 0)")), lit(GREATEST_LONG))
    label_errors = encoded.groupBy("key").agg(
        total_error.cast("long").alias("label_error")
    )
    return salted_join(encoded, label_errors, "key", "vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def training_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `mined_triples` on the embeddings table."""
    return mined_triples(read_table(spark, sf_dir, "embeddings"))


def mined_triples(vectors: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of five positives per anchor (ids divisible by 50)."""
    return build_segment_index(vectors, scale=256).hard_negatives(
        vectors.filter("vec_id % 50 = 0"),
        positives=5,
        negatives=3,
        least_share=0.5,
        greatest_share=0.95,
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's SimHash and find its neighbours within Hamming distance 3."""
    return with_neighbours(simhash(read_table(spark, sf_dir, "documents")), radius=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `of` is `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
