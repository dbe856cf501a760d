"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

A task gathers the distinct pre-tokens of its texts and lays the bytes of those
it has not met before out as linked symbols.  An inverted index leads from each token pair to its
positions.  Pairs are merged in rank order, everywhere at once; a merge only
looks again at the symbols next to it.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsflow.llm.text import map_texts, pre_tokens

#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000

NONE = np.iinfo(np.int64).max


class Merges:
    """The merge table of a rank file: which token two adjacent tokens form."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks]
        pairs.sort()
        self.pair, self.rank = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        # A token that can take part in a merge of a lower rank than its own:
        # it must be formed one by one, as that merge would come first.
        self.turns_back = {int(part) for key, rank in pairs
                           for part in (key >> 32, key & 0xFFFFFFFF) if rank < part}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.pair):
            return np.full(len(left), NONE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many ids each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbol)
        word = np.repeat(np.arange(len(words)), sizes)
        # One extra symbol at the end stands for "no neighbour".
        after = np.arange(1, n + 1)
        after[np.cumsum(sizes)[sizes > 0] - 1] = n
        before = np.arange(-1, n)
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = n
        after = np.append(after, n)
        symbol = np.append(symbol, 0)
        alive = np.ones(n + 1, bool)
        rank = np.full(n + 1, NONE)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def look(at: np.ndarray) -> None:
            """Index the pairs that start at these positions."""
            at = at[at < n]
            right = after[at]
            found = np.where(right < n, self.ranks_of(symbol[at], symbol[right]), NONE)
            rank[at] = found
            keep = found < NONE
            at, found = at[keep], found[keep]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for some, r in zip(np.split(at, cuts), found[np.append(0, cuts)].tolist()):
                if r not in index:
                    heapq.heappush(queue, r)
                index[r].append(some)

        look(np.arange(n))
        while queue:
            r = heapq.heappop(queue)
            at = np.unique(np.concatenate(index.pop(r)))
            at = at[alive[at] & (rank[at] == r)]
            if not len(at):
                continue
            if r in self.turns_back:
                first = np.append(True, np.diff(word[at]) > 0)
                rest, at = at[~first], at[first]
                if len(rest):
                    heapq.heappush(queue, r)
                    index[r].append(rest)
            elif len(at) > 1:
                # In a run such as "aaa" the pairs overlap: take every other one.
                linked = np.append(False, after[at[:-1]] == at[1:])
                if linked.any():
                    place = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(linked, 0, place))
                    at = at[(place - start) % 2 == 0]
            gone = after[at]
            symbol[at] = r
            alive[gone] = False
            after[at] = after[gone]
            before[after[at]] = at
            before[n] = n
            look(np.unique(np.concatenate([at, before[at]])))
        ids = symbol[:n][alive[:n]]
        return ids, np.bincount(word[alive[:n]], minlength=len(words))


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)


def encode(df: DataFrame, ranks_path: str, text: str = "text", output: str = "ids",
           keep_text: bool = True) -> DataFrame:
    """Add the token ids of each whole text as an array.

    Special strings are ordinary text.  Null and empty texts give an empty
    array.
    """

    def prepare():
        table, split = merges(ranks_path), pre_tokens()
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ids, sizes = np.empty(0, np.int64), np.empty(0, np.int64)

        def compute(texts: list[str]) -> list:
            nonlocal ids, sizes
            if len(numbers) > REMEMBERED:
                numbers.clear()
                ids, sizes = ids[:0], sizes[:0]
            found = [np.fromiter(map(numbers.__getitem__, split(text)), np.int32) for text in texts]
            unseen = [word.encode() for word in islice(numbers, len(sizes), None)]
            if unseen:
                more = table.encode(unseen)
                ids, sizes = np.append(ids, more[0]), np.append(sizes, more[1])
            starts = np.cumsum(sizes) - sizes
            offsets, parts = [0], []
            for words in found:
                size = sizes[words]
                total = int(size.sum())
                # Position of each id: its word's start plus its place in the word.
                shift = np.repeat(starts[words] - (np.cumsum(size) - size), size)
                parts.append(ids[shift + np.arange(total)].astype(np.int32))
                offsets.append(offsets[-1] + total)
            flat = np.concatenate(parts) if parts else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))]

        return compute

    return map_texts(df, text, f"`{output}` array<int>", prepare, keep_text)


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Replace an array of token ids by the bytes it stands for (null gives none)."""
    from pyspark.sql.types import BinaryType, StructField, StructType

    kept = [c for c in df.columns if c.lower() not in (ids.lower(), output.lower())]
    schema = StructType([f for f in df.schema if f.name in kept] + [StructField(output, BinaryType())])

    def run(batches):
        tokens = merges(ranks_path).tokens
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                data = [b"".join([tokens[i] for i in row.tolist()])
                        for row in (np.asarray(x.values if x.is_valid else [], np.int64)
                                    for x in part.column("__ids"))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(data, pa.binary())], names=schema.names)

    return df.select(*(df[c] for c in kept), df[ids].alias("__ids")).mapInArrow(run, schema)
