"""Tokenization with a byte-level BPE file from the ``tokenizers`` library."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import regex
import tiktoken

# The byte-level pre-tokenizer's pattern, with possessive quantifiers to avoid backtracking on long runs.
_PRETOKENIZE_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_LONG_WHITESPACE_SPLIT_PATTERN = r"(?=\s\S)(?<=\s{64})(?!\s\L<special>)"

# Vocabulary files store these bytes as is, and map all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


@dataclass(frozen=True)
class ByteLevelBpe:
    """A BPE tokenizer backed by tiktoken. Produces the same ids as ``tokenizers``, about six times as fast."""

    ranks: dict[bytes, int]
    special_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelBpe":
        """Load a GPT-2-style tokenizer file: no normaliser, no prefix space, and ids in merge order."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab = spec["model"]["vocab"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            vocab["".join(merge).replace(" ", "")] for merge in spec["model"]["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in vocab.items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids. Special tokens are recognised in the text but never added."""
        special_tokens = self.special_tokens
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # The regex overflows on a million whitespace characters before a word, but not on trailing whitespace.
                parts = regex.split(
                    _LONG_WHITESPACE_SPLIT_PATTERN, text, special=list(special_tokens)
                )
                return np.concatenate(
                    [
                        encoding.encode_to_numpy(part, allowed_special="all")
                        for part in parts
                    ]
                )

        return encode
