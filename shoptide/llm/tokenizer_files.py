"""Loading of public tokenizer files, which only need to exist on the driver."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
