"""Read the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Cap the size because the vocabulary is sent to every executor. The largest public ones are a tenth of this.
MAX_FILE_BYTES = 64 * 1024 * 1024


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a tiktoken file, by default ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
    lines = read_lines(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_lines(path: str) -> list[bytes]:
    """Read the non-empty lines of a vocabulary file. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {MAX_FILE_BYTES} bytes"
        )
    return [line for line in Path(path).read_bytes().splitlines() if line]
