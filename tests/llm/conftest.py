import pytest

from searoom.llm import (
    decontamination,
    groups,
    line_dedup,
    lookups,
    repeated_passages,
    salting,
    tiles,
)
from searoom.llm.corpus import get_tokenizer_path
from searoom.llm.personal_data import fit_span_model
from searoom.llm.pii_examples import generate_example_sentences
from searoom.llm.token_counts import PrefixCounter


@pytest.fixture(params=["as_small", "as_huge"])
def either_scale(request, monkeypatch):
    """Run a test with default thresholds, then with ones so low that nothing is broadcast and every key is hot."""
    if request.param == "as_huge":
        request.getfixturevalue("tiny_batches")
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(groups, "TASK_LINKS", 0)
        monkeypatch.setattr(salting, "SALT_ROWS", 2)
        monkeypatch.setattr(tiles, "TILE_ROWS", 16)
        monkeypatch.setattr(repeated_passages, "TILE_BYTES", 400)
        monkeypatch.setattr(line_dedup, "SHARD_WORDS", 4)
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(generate_example_sentences(spark))


@pytest.fixture(scope="session")
def counter():
    return PrefixCounter(get_tokenizer_path("byte_bpe_50k.json"))
