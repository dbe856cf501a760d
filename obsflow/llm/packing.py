"""Pack documents into training sequences of several context sizes.

Documents are encoded and routed to tiers of context sizes.  One longer than
the longest context gives full windows first; what is left of it, like any
shorter document, goes to the smallest tier that holds it whole.  Each tier is
packed from its longest piece down, and the gaps are filled from the same and
shorter tiers: by the longest piece that fits, at last by cutting one.  So all
sequences are full but for one in each large block of documents; those are
packed once more together.

Sequences of a block are dealt to steps, groups that a trainer takes at once,
so that the steps of a block hold about as many sequences of each context size
and ask for about the same work in attention.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.text import bound_batches, slices
from obsflow.llm.tokenizer import encoder
from obsflow.session import stored

#: Tokens packed together by a task.
BLOCK = 4 << 20

#: (document of the block, first token, tokens)
Piece = tuple[int, int, int]


def fill(sizes: Sequence[int], contexts: Sequence[int]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack documents of these sizes: (context, pieces) per full sequence, and the pieces left over.

    The pieces left over are shorter together than the longest context.
    """
    contexts = sorted(contexts)
    longest = contexts[-1]
    tiers: list[list[tuple[int, int, int]]] = [[] for _ in contexts]  # (tokens, document, first token)
    full: list[tuple[int, list[Piece]]] = []

    def tier(size: int) -> int:
        return next(i for i, context in enumerate(contexts) if size <= context)

    for doc, size in enumerate(sizes):
        rest = size % longest
        full += [(longest, [(doc, start, longest)]) for start in range(0, size - rest, longest)]
        if rest:
            tiers[tier(rest)].append((rest, doc, size - rest))
    for pieces in tiers:
        pieces.sort()

    left: list[Piece] = []
    for level in reversed(range(len(contexts))):
        while tiers[level]:
            size, doc, start = tiers[level].pop()
            sequence, gap = [(doc, start, size)], contexts[level] - size
            for pieces in reversed(tiers[: level + 1]):
                while gap and (fits := bisect_right(pieces, (gap + 1,))):
                    size, doc, start = pieces.pop(fits - 1)
                    sequence.append((doc, start, size))
                    gap -= size
            if gap and (pieces := next(filter(None, tiers[: level + 1]), None)):
                size, doc, start = pieces.pop()  # longer than the gap, or it would have fitted
                sequence.append((doc, start, gap))
                insort(tiers[tier(size - gap)], (size - gap, doc, start + gap))
                gap = 0
            if gap:
                left += sequence
            else:
                full.append((contexts[level], sequence))
    return full, left


def deal(full: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """The step of each sequence: costliest first, to and fro over the steps."""
    steps = max(1, round(sum(context for context, _ in full) / step_tokens))
    work = [(context, sum(size * size for *_, size in pieces)) for context, pieces in full]
    step = [0] * len(full)
    for place, i in enumerate(sorted(range(len(full)), key=work.__getitem__, reverse=True)):
        turn, at = divmod(place, steps)
        step[i] = at if turn % 2 == 0 else steps - 1 - at
    return step


def pack(docs: DataFrame, tokenizer_path: str, contexts: Sequence[int] = (256, 512, 1024),
         end_token: int = 0, step_tokens: int = 64 * 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: the key; ``start`` and ``length`` of the piece in the document's
    tokens; ``doc_tokens``, the number of these; ``ids``, the piece's ids as
    little-endian unsigned 32-bit integers; ``sequence_id``, ``context`` (the
    sequence's size) and ``offset`` in the sequence; ``step_id``.  Only the
    last sequence of the whole table, or of some billions of tokens, can be
    shorter than its context.

    A document is its whole text's ids and then ``end_token``; a null or empty
    text has that token only.  Rows with a missing or repeated key are packed
    as documents of their own.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    fields = (f"key {key_type}, start long, length long, doc_tokens long, ids binary, "
              "sequence_id long, context int, offset int, step_id long")
    names = [field.split()[0] for field in fields.split(", ")]

    def sequences(block: list[tuple], first: int, last: bool) -> tuple[pa.RecordBatch, int]:
        """Pack (key, start, document's tokens, ids) rows; what is left over has no step unless ``last``."""
        full, left = fill([len(ids) for *_, ids in block], contexts)
        steps = deal(full, step_tokens)
        if left:
            size = sum(n for *_, n in left)
            full.append((next(c for c in sorted(contexts) if size <= c), left))
            steps.append(max(steps, default=0) if last else None)
        out = []
        for number, ((context, pieces), step) in enumerate(zip(full, steps), first):
            offset = 0
            for doc, start, length in pieces:
                name, before, total, ids = block[doc]
                out.append((name, before + start, length, total, ids[start : start + length].tobytes(),
                            number, context, offset, None if step is None else first + step))
                offset += length
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=names), first + len(full)

    types = [rows_type(rows, "key"), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
             pa.int64(), pa.int32(), pa.int32(), pa.int64()]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer_path), TaskContext.get().partitionId() << 32
        block, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found = encode(pc.fill_null(part.column("text"), "").to_pylist())
                for name, ids in zip(part.column("key").to_pylist(), found):
                    block.append((name, 0, len(ids) + 1, np.append(ids, np.uint32(end_token))))
                    held += len(ids) + 1
                if held >= BLOCK:
                    made, number = sequences(block, number, last=False)
                    yield made
                    block, held = [], 0
        yield sequences(block, number, last=False)[0]

    def again(group: pa.Table) -> pa.Table:
        # Numbers of the first packing start with a partition's number, far below 2^30.
        first = (1 << 30) + group["group"][0].as_py() << 32
        block = [(r["key"], r["start"], r["doc_tokens"], np.frombuffer(r["ids"], np.uint32))
                 for r in group.select(names[:5]).to_pylist()]
        return pa.Table.from_batches([sequences(block, first, last=True)[0]])

    made = stored(rows.mapInArrow(encoded, fields), "sequences")
    left = made.filter("step_id is null")
    groups = 1 + (left.agg(F.sum("length")).first()[0] or 0) // BLOCK
    rest = (left.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).cast("long"))
            .groupBy("group").applyInArrow(again, fields))
    return made.filter("step_id is not null").union(rest).withColumnRenamed("key", key)


def rows_type(rows: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema[column].dataType)
