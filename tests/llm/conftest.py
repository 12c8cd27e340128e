from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_support import prose


@pytest.fixture()
def odd_texts() -> list[str | None]:
    """Missing, empty, blank, repeated and very long texts, and characters beyond ASCII."""
    return [None, "", " \t\n", "one", "one", prose(1, 60), prose(1, 60), "é ß 中文 🙂 \u00a0 x", "word " * 20_000, "z" * 50_000, "a\n\na\nb"]
