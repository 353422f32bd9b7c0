"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and its output is written as Parquet to the shared folder
before the next stage reads it. All stages but the last preserve the columns of `docs`, regardless
of their names. No stage truncates its input text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from clusterframe.llm import (
    drop_near_duplicates,
    pack_documents,
    remove_duplicate_spans,
    table_scope,
    tokenizer_file,
    train_quality_model,
)
from clusterframe.llm.queries import (
    END_ID,
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    TOKENIZER,
)
from clusterframe.llm.support.tables import stored
from clusterframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter `docs` with a quality classifier trained on the labelled documents in `sf_dir`.

    Without labels, all documents are kept. The score depends only on the text, so duplicate rows
    get the same result and null ids have no effect. Null text is scored as an empty string, and
    the threshold is inclusive.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = train_quality_model(*training_tables).score(_nest_metadata(docs))
    return _unnest_metadata(scored.filter(col("score") >= MIN_QUALITY_SCORE), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest id.

    Rows with the same id and text are reduced to one. A row with a null id, or with null or empty
    text, is never treated as a duplicate of another document.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and update `n_chars`.

    Documents that lose all their words are dropped; those already null or empty are kept. Rows with
    the same id are not deduplicated against each other, and rows with a null id are unchanged.
    """
    deduped = remove_duplicate_spans(_nest_metadata(docs), window=50)
    filtered = deduped.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("rest.n_chars"))
        filtered = filtered.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unnest_metadata(filtered, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with token ids, checksum and position.

    Every row is packed regardless of its id, and null or empty text yields only the end token.
    Pieces of equal length are placed in id order. Other columns are dropped.
    """
    pieces = pack_documents(docs, tokenizer_file(TOKENIZER), END_ID, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, deleting intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    with table_scope() as scope:
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
            scope.keep_only(docs)
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct to avoid name collisions with operator output."""
    metadata = struct("*").dropFields("text")
    return docs.select("doc_id", "text", metadata.alias("rest"))


def _unnest_metadata(rows: DataFrame, original: DataFrame) -> DataFrame:
    cols = (
        col("text") if name == "text" else col("rest")[name]
        for name in original.columns
    )
    return rows.select(*cols).toDF(*original.columns)
