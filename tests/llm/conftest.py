import pytest

from lumagrade.llm import corpus


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the block size so that small test inputs span many blocks, as a real corpus does."""
    monkeypatch.setattr(corpus, "_BLOCK_SIZE", 500)
