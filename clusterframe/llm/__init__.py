"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this subpackage, and only it needs the `llm` extra.

Results are evaluated lazily, so two side effects persist after a call. The tables that a result
reads stay in the shared folder until an enclosing `table_scope` releases them. If the session has
not set `spark.sql.execution.arrow.maxBytesPerBatch`, it is set to 4 MB to limit Python worker
memory.
"""

from clusterframe.llm.bpe import bpe_decode, bpe_encode, read_ranks, token_table
from clusterframe.llm.extraction import extract_main_text
from clusterframe.llm.fingerprints import (
    close_fingerprints,
    likeness,
    simhash,
    with_neighbours,
)
from clusterframe.llm.hard_negatives import SegmentIndex, build_segment_index
from clusterframe.llm.language_model import LanguageModel, train_language_model
from clusterframe.llm.minhash import drop_near_duplicates, near_duplicates
from clusterframe.llm.packing import assemble_sequences, pack_documents
from clusterframe.llm.quality import Ftrl, QualityModel, train_quality_model
from clusterframe.llm.revisions import compare_revisions
from clusterframe.llm.search import SlicedIndex, build_sliced_index
from clusterframe.llm.substring_dedup import duplicate_spans, remove_duplicate_spans
from clusterframe.llm.support.encoders import tokenizer_file
from clusterframe.llm.support.scopes import table_scope
from clusterframe.llm.support.successors import with_successors
from clusterframe.llm.token_counts import count_tokens
from clusterframe.llm.vector_codes import Codebooks, train_codebooks
from clusterframe.llm.vector_dedup import embedding_duplicates

__all__ = [
    "Codebooks",
    "Ftrl",
    "LanguageModel",
    "QualityModel",
    "SegmentIndex",
    "SlicedIndex",
    "assemble_sequences",
    "bpe_decode",
    "bpe_encode",
    "build_segment_index",
    "build_sliced_index",
    "close_fingerprints",
    "compare_revisions",
    "count_tokens",
    "drop_near_duplicates",
    "duplicate_spans",
    "embedding_duplicates",
    "extract_main_text",
    "likeness",
    "near_duplicates",
    "pack_documents",
    "read_ranks",
    "remove_duplicate_spans",
    "simhash",
    "table_scope",
    "token_table",
    "tokenizer_file",
    "train_codebooks",
    "train_language_model",
    "train_quality_model",
    "with_neighbours",
    "with_successors",
]
