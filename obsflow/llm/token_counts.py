"""Count tokens without producing token ids.

Most words of a corpus repeat, and a byte-level BPE tokenizer encodes each
pre-token by itself.  So the pieces of a distinct pre-token are counted once
and the counts are joined to the pre-token frequencies of each document.  The
join happens inside each task, against a dictionary of the pre-tokens that the
task has met: shuffling one row per document and word would move several times
the corpus.
"""

from __future__ import annotations

import os
from collections import Counter

import regex
from pyspark.sql import DataFrame

from obsflow.llm.text import map_texts, pre_tokens

#: Pre-tokens remembered by a task before it starts afresh.
REMEMBERED = 500_000

#: Outside these ranges Unicode versions disagree on what is a letter, and the
#: tokenizer's own splitter is asked instead.
UNUSUAL = regex.compile(r"[^\x00-\u0557\u2000-\u206f\u20a0-\u20bf\u2190-\u23ff\u3000-\u30ff\u4e00-\u9fef\uac00-\ud7a3]")


def with_token_counts(df: DataFrame, tokenizer_path: str, text: str = "text",
                      output: str = "n_tokens", keep_text: bool = True) -> DataFrame:
    """Add the number of tokens of each whole text.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library.  Special strings inside a text count as one token, as that
    library treats them by default; none are added.  Null and empty texts
    count 0.
    """

    def prepare():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split = pre_tokens()
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        pieces: dict[str, int] = {}

        def words(text: str) -> list[str]:
            if UNUSUAL.search(text):
                return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            return split(text)

        def compute(texts: list[str]) -> list:
            if len(pieces) > REMEMBERED:
                pieces.clear()
            frequencies, marked = [], []
            for text in texts:
                parts = marks.split(text) if special else [text]
                marked.append(len(parts) - 1)
                frequency = Counter(words(parts[0]))
                for part in parts[1:]:
                    frequency.update(words(part))
                frequencies.append(frequency)
            unseen = list(set().union(*frequencies) - pieces.keys())
            for start in range(0, len(unseen), 20_000):
                some = unseen[start : start + 20_000]
                pieces.update(zip(some, map(len, tokenizer.encode_batch(some, add_special_tokens=False))))
            return [[n + sum(pieces[word] * times for word, times in frequency.items())
                     for n, frequency in zip(marked, frequencies)]]

        return compute

    return map_texts(df, text, f"`{output}` long", prepare, keep_text)
