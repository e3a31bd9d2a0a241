import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def library_tokenizer():
    """Return a function that loads the reference Hugging Face tokenizer for a vocabulary file."""
    return lambda filename: Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], filename))
    )
