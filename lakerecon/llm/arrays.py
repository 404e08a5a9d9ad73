"""Small helpers that run inside Arrow tasks: words, word hashes and windows of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Entries that a task's memo of word hashes holds before it starts afresh.
MEMO_WORDS = 500_000
LONGS = T.ArrayType(T.LongType())
# Odd multipliers that spread bits over a hash.
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def text_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], Iterable[dict[str, object]]], schema: T.StructType
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch; it yields dicts of equally long columns named as in ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in rows(batch):
                yield pa.RecordBatch.from_arrays(
                    [
                        c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                        for f, c in ((f, columns[f.name]) for f in arrow)
                    ],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)


def fields(**types: str | T.DataType) -> T.StructType:
    """A schema of nullable columns from names and types."""
    out = T.StructType()
    for name, kind in types.items():
        out.add(name, kind)
    return out


class Memo(dict):
    """What a Python worker has learned about words. Workers outlive their tasks, so only the memo used last is kept."""

    in_use: Memo | None = None

    def take_up(self) -> None:
        if Memo.in_use is not self:
            if Memo.in_use is not None:
                Memo.in_use.clear()
            Memo.in_use = self

    @staticmethod
    def put_away() -> None:
        """Forget the memo in use, before work that needs the memory and no memo."""
        if Memo.in_use is not None:
            Memo.in_use.clear()
            Memo.in_use = None


class WordHashes(Memo):
    """Each word's 64-bit hash, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_MEMO = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    _MEMO.take_up()
    return np.fromiter(map(_MEMO.__getitem__, words), np.uint64, len(words))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two sequences that follow one another."""
    out = (a ^ (a >> np.uint64(32))) * _ODD + b
    return (out ^ (out >> np.uint64(29))) * _MIX


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes; none if there are fewer.

    Runs of 1, 2, 4 ... words are joined to the size wanted.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, width, out, done = hashes * np.uint64(2 * seed + 1), 1, None, 0
    while done < size:
        if size & width:
            part = power[done : done + n]
            out = part if out is None else _joined(out, part)
            done += width
        if done < size:
            power = _joined(power[:-width], power[width:])
            width *= 2
    return out
