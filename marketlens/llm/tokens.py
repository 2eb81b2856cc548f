"""Token ids of a byte-level BPE tokenizer file, with a fast path.

The ``tokenizers`` library defines the ids. Most text takes a shorter way to the
same ids: the file's vocabulary loaded into ``tiktoken``. That way is taken only
if the file's merges are ordered as its ids are, and only for texts of common
Latin characters without special-token strings, where both libraries split words
alike. Everything else goes through ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# The word-splitting pattern of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e¡-ſ‐-‧€]|<\\|")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level files write visible Latin-1 bytes as themselves and the rest,
    in order, as the characters from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenIds:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.exact = Tokenizer.from_file(path)
        self.quick = None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
                 and not spec.get("normalizer") and model.get("type") == "BPE")
        if plain:
            vocab = model["vocab"]
            merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
            if all(a < b for a, b in zip(merged, merged[1:])):
                import tiktoken

                byte, special = _byte_of_letter(), {t["content"] for t in spec["added_tokens"]}
                ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if t not in special}
                self.quick = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.quick is None or _UNUSUAL.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.quick.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of a file, loaded once per Python worker."""
    return TokenIds(path)
