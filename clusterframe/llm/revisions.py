"""Measure how much edits change document fingerprints, with unrelated documents as a baseline.

A useful Hamming radius includes revisions of a text and excludes unrelated texts. The document with
the next id serves as the unrelated text. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    length,
    max_by,
    min_by,
    posexplode,
    sha2,
)

from clusterframe.llm.fingerprints import likeness, simhash, with_neighbours
from clusterframe.llm.support.scopes import tidy
from clusterframe.llm.support.tables import stored, text_or_empty


@tidy
def compare_revisions(
    texts: DataFrame, edited_col: str = "edited", radius: int = 3
) -> DataFrame:
    """Compare each document's fingerprint with those of its edited text and the next document.

    `texts` is the output of `with_successors` plus `edited_col`. Returns one row per input row with
    `doc_id`, `n_chars`, `edited_sha256`, the hex-encoded `fingerprint` and `edited_fingerprint`, the
    similarities `near_edited` and `near_next`, and the columns added by `with_neighbours`.

    Null edited text is treated as empty. Duplicate rows are preserved, a single document is its own
    successor, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stored(_compute_digests_and_fingerprints(texts, edited_col))
    next_fingerprints = fingerprints.selectExpr(
        "place AS next_place", "fingerprint AS next"
    )
    return (
        with_neighbours(fingerprints, radius, id_col="id")
        .join(next_fingerprints, "next_place")
        .select(
            col("id").alias("doc_id"),
            "n_chars",
            "edited_sha256",
            format_string("%016x", "fingerprint").alias("fingerprint"),
            format_string("%016x", "edited").alias("edited_fingerprint"),
            likeness(col("fingerprint"), col("edited")).alias("near_edited"),
            likeness(col("fingerprint"), col("next")).alias("near_next"),
            "n_near",
            "first_near_id",
        )
    )


def _compute_digests_and_fingerprints(texts: DataFrame, edited_col: str) -> DataFrame:
    edited_text = text_or_empty(edited_col)
    versions = texts.select(
        "place", posexplode(array("text", edited_text)).alias("edits", "text")
    )
    fingerprints = (
        simhash(versions, ["place", "edits"])
        .groupBy("place")
        .agg(
            min_by("fingerprint", "edits").alias("fingerprint"),
            max_by("fingerprint", "edits").alias("edited"),
        )
    )
    n_chars = length("text").cast("long").alias("n_chars")
    digest = sha2(edited_text, 256).alias("edited_sha256")
    return texts.select("place", "next_place", "id", n_chars, digest).join(
        fingerprints, "place"
    )
