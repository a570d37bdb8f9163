"""Whole texts to token ids, exactly as the ``tokenizers`` library gives them.

That library keeps offsets and strings for every token, which takes most of its time. A plain
byte-level vocabulary, one whose ids follow the order of its merges, is the same thing as a table
of ranks, and the ``tiktoken`` library encodes by such a table about five times as fast.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How these vocabularies split a text into words, with Unicode's classes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others, in order, as characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _as_ranks(tokenizer_json: str) -> tiktoken.Encoding | None:
    """The vocabulary as a table of ranks, or None if it isn't plain byte-level."""
    own = json.loads(tokenizer_json)
    model, split, added = own["model"], own["pre_tokenizer"] or {}, own["added_tokens"]
    plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split["add_prefix_space"] and not own["normalizer"]
             and not any(model.get(key) for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(token[key] for token in added for key in ("single_word", "lstrip", "rstrip")))
    if not plain:
        return None
    vocab, merges = model["vocab"], (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    if any(vocab[left + right] != 256 + i for i, (left, right) in enumerate(merges)):
        return None
    byte_of = _byte_of_character()
    special = {token["content"]: token["id"] for token in added}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Vocabulary:
    """Encodes texts without added special tokens; special strings inside a text become their own token."""

    def __init__(self, tokenizer_json: str):
        self.library, self.ranks = Tokenizer.from_str(tokenizer_json), _as_ranks(tokenizer_json)

    @property
    def bits(self) -> int:
        """The least number of bits that hold every id."""
        return max(self.library.get_vocab(with_added_tokens=True).values()).bit_length()

    def ids(self, text: str) -> np.ndarray:
        if self.ranks:
            try:
                return self.ranks.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of a million spaces is too long for its pattern search
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


_known: dict[int, Vocabulary] = {}


def vocabulary(tokenizer_json: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's text, made once per process."""
    key = hash(tokenizer_json)
    if key not in _known:
        _known[key] = Vocabulary(tokenizer_json)
    return _known[key]


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    return vocabulary(tokenizer_json).ids
