"""Token ids exactly as the ``tokenizers`` library gives them, in a fraction of its time."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np
import regex

from obsflow.llm.text import PRE_TOKEN
from obsflow.llm.token_counts import UNUSUAL

#: The quick encoder cannot take white space of any length.
LONG_GAP = regex.compile(r"\s{2000}")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranks_of(path: str) -> dict[bytes, int] | None:
    """Tokens of a byte-level BPE file as bytes with their ids, or None if ids are not in merge order."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, special = content["model"], {t["content"] for t in content["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    plain = (content["normalizer"] is None and content["pre_tokenizer"]["type"] == "ByteLevel"
             and not content["pre_tokenizer"]["add_prefix_space"] and content["pre_tokenizer"]["use_regex"])
    if not plain or merged != sorted(merged):
        return None
    symbols = byte_symbols()
    return {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


def encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their token ids, without added special tokens.

    Ordinary texts go through ``tiktoken`` with the same merges.  Texts with
    special strings, characters on which Unicode versions disagree or very
    long white space go through ``tokenizers`` itself.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    special = [t.content for t in library.get_added_tokens_decoder().values()]
    ranks = ranks_of(path)
    quick = ranks and tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if not quick or any(s in text for s in special) or UNUSUAL.search(text) or LONG_GAP.search(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(quick.encode_ordinary(text), np.uint32)

    return lambda texts: [encode(text) for text in texts]
