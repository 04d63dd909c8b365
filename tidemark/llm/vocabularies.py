"""Where tokenizer files come from."""

from __future__ import annotations

import os


def tokenizer_text(name: str, path: str | None = None) -> str:
    """Content of a tokenizer file: at ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
