"""Byte-level BPE vocabulary files in the ``tokenizers`` JSON layout."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

# How a byte-level vocabulary splits text before merging: contractions, then runs of letters,
# digits or other signs with at most one leading space, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The file's JSON text, checked to be a byte-level BPE vocabulary. A few MB at most."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    splitter = spec.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
    if spec["model"]["type"] != "BPE" or not plain or spec.get("normalizer"):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return text


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: visible Latin-1 signs for themselves, others from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def special_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


@lru_cache(maxsize=4)
def id_encoder(vocabulary: str, words: str = SPLIT_PATTERN):
    """A fast encoder that gives the same ids as the vocabulary's own library."""
    import tiktoken

    spec = json.loads(vocabulary)
    byte_of = {letter: b for b, letter in byte_letters().items()}
    special = special_tokens(spec)
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def encode_text(vocabulary: str, text: str) -> np.ndarray:
    """The ids of a whole text; special strings in it have ids of their own.

    The fast encoder cannot split texts with very long runs of white space. Such a text is split
    here instead, and each word encoded on its own.
    """
    encoder = id_encoder(vocabulary)
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        pass
    one_word = id_encoder(vocabulary, "(?s:.+)")
    special = "|".join(map(regex.escape, sorted(encoder.special_tokens_set, key=len, reverse=True)))
    ids: list[int] = []
    for part in regex.split(f"({special})", text) if special else [text]:
        if part in encoder.special_tokens_set:
            ids.append(encoder.encode_single_token(part))
        else:
            for word in regex.findall(SPLIT_PATTERN, part):
                ids += one_word.encode_ordinary(word)
    return np.array(ids, np.uint32)
