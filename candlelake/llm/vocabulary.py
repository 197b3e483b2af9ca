"""Tokenizer file loading for the driver and executors."""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

from candlelake.errors import UsageError


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so that executors do not need a local copy."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise UsageError(
                "name the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, name).read_text(encoding="utf-8"))

    @property
    def tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def pieces(self) -> dict[int, str]:
        return {
            token_id: piece for piece, token_id in self.tokenizer.get_vocab().items()
        }


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable parallelism: a task has one core, but the library would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
