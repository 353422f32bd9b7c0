from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clusterframe.llm import QualityModel, tokenizer_file
from clusterframe.sources.scratch import get_checkpoint_dir


@pytest.fixture(scope="session")
def library_ids():
    """Return a factory that builds the reference library's encoder for a tokenizer file name."""

    def load_reference_encoder(name: str):
        if name.endswith(".model"):
            processor = SentencePieceProcessor(model_file=tokenizer_file(name))
            return lambda text: processor.encode(text or "")
        tokenizer = Tokenizer.from_file(tokenizer_file(name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_reference_encoder


@pytest.fixture
def scores_by_text(monkeypatch):
    """Patch `QualityModel.score` to use the text, cast to double, as the score."""

    def fake_score(model, docs):
        return docs.withColumn("score", col("text").cast("double"))

    monkeypatch.setattr(QualityModel, "score", fake_score)


@pytest.fixture
def new_tables(spark):
    """Return a function that lists checkpoint subdirectories created since the test began."""
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    return lambda: set(checkpoint_dir.iterdir()) - existing_paths
