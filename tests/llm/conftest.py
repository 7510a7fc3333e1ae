import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cryoledger.llm.encoding import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(vocabularies):
    """Return a reference encoder that calls the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(str(vocabularies / DEFAULT_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
