"""Helpers for locating tokenizer files and loading them for broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. The file only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes, the most that is broadcast"
        )
    return file.read_bytes()
