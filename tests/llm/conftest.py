from __future__ import annotations

import os
from pathlib import Path

import pytest

from hazeline.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
