"""Removal of passages that occurred earlier in the corpus, located by Aho-Corasick automata.

1. One pass over the corpus samples each text's anchors: of the word sequences inside a window,
   the one with the smallest hash. Equal windows have equal anchors, so a window can only recur
   where its anchor does. The anchors that several texts hold are counted by Spark.
2. Only windows with such an anchor are hashed and grouped, which confirms the recurring ones and
   names the first document of each. Runs of them are the recurring phrases, taken from that text.
3. Phrases go to the later documents that share a window with them. Each shard of documents compiles
   its phrases into an automaton over words and streams its texts through it, which finds every
   occurrence word for word.

Of equal texts, only the first takes part in these steps: all words of the others are repeats.

A phrase that a third of all documents hold is one row of each count, combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import LONGS, fields, map_batches, text_bytes, window_hashes, word_hashes
from lakerecon.session import drop_stored, store_rows

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
# Most windows in one phrase; longer runs are cut, so that a document gets what it shares and little more.
PHRASE_WINDOWS = 200
# Words of phrases in one automaton, about; the next documents of the shard get a new one.
AUTOMATON_WORDS = 50_000


def _long_lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), type=pa.int64()))


def window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of word hashes: the smallest hash of the word sequences inside it."""
    out, width, size = window_hashes(hashes, ANCHOR_WORDS, seed=2), 1, window - ANCHOR_WORDS + 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def repeated_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Whether each window of one text also starts earlier in it."""
    found = window_hashes(hashes, window)
    ordered = np.sort(found)
    if (ordered[1:] != ordered[:-1]).all():
        return np.zeros(len(found), bool)
    again = np.ones(len(found), bool)
    again[np.unique(found, return_index=True)[1]] = False
    return again


def removal(words: list[bytes], again: np.ndarray, window: int) -> tuple[int, str]:
    """Number of words that the marked windows cover, and the SHA-256 of the others joined by spaces."""
    if not again.any():
        return 0, hashlib.sha256(b" ".join(words)).hexdigest()
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(again)] += again
    edges[window : window + len(again)] -= again
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
    return len(words) - len(kept), hashlib.sha256(b" ".join([words[k] for k in kept])).hexdigest()


def _scan(docs: DataFrame, window: int) -> DataFrame:
    """Per row: its result as far as the text alone decides it, and its distinct anchors."""
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        n_words, n_removed, kept, anchors = [], [], [], []
        for text in batch[2].to_pylist():
            words = text.split()
            again, found = np.zeros(0, bool), np.zeros(0, np.uint64)
            if len(words) >= window:
                hashes = word_hashes(words)
                again, found = repeated_windows(hashes, window), np.unique(window_anchors(hashes, window))
            removed, digest = removal(words, again, window)
            n_words.append(len(words))
            n_removed.append(removed)
            kept.append(digest)
            anchors.append(found)
        yield {
            "id": batch[0],
            "text_key": batch[1],
            "n_words": n_words,
            "n_removed": n_removed,
            "kept_sha256": kept,
            "anchors": _long_lists(anchors),
        }

    kind = docs.schema["id"].dataType
    schema = fields(
        id=kind, text_key="long", n_words="long", n_removed="long", kept_sha256="string", anchors=LONGS
    )
    return map_batches(docs, rows, schema)


def _window_rows(suspects: DataFrame, window: int) -> DataFrame:
    """Two hashes of each window whose anchor recurs, once per text: of its words in order, and of their sum."""
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, texts, anchors = batch
        for k, text in enumerate(texts.to_pylist()):
            hashes = word_hashes(text.split())
            at = np.isin(window_anchors(hashes, window), anchors[k].values.to_numpy().view(np.uint64))
            a, first = np.unique(window_hashes(hashes, window)[at], return_index=True)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
            b = ((sums[window:] - sums[:-window]) >> np.uint64(32)).astype(np.uint32)[at][first]
            yield {"id": pa.repeat(ids[k], len(a)), "a": a.view(np.int64), "b": b.view(np.int32)}

    narrow = suspects.select("id", "text", "anchors")
    return map_batches(narrow, rows, fields(id=suspects.schema["id"].dataType, a="long", b="integer"))


def _phrases(sources: DataFrame, window: int) -> DataFrame:
    """Runs of recurring windows in the text that holds them first, with the windows' hashes."""
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, texts, wanted = batch
        source, start, phrase, windows = [], [], [], []
        for k, text in enumerate(texts.to_pylist()):
            words = text.split()
            found = window_hashes(word_hashes(words), window)
            at = np.isin(found, wanted[k].values.to_numpy().view(np.uint64))
            edges = np.flatnonzero(np.diff(np.concatenate(([False], at, [False])).astype(np.int8))).tolist()
            for first, end in zip(edges[::2], edges[1::2]):
                for a in range(first, end, PHRASE_WINDOWS):
                    b = min(end, a + PHRASE_WINDOWS)
                    source.append(ids[k].as_py())
                    start.append(a)
                    phrase.append(b" ".join(words[a : b + window - 1]))
                    windows.append(np.unique(found[a:b]))
        yield {"source": source, "start": start, "phrase": phrase, "windows": _long_lists(windows)}

    schema = fields(source=sources.schema["id"].dataType, start="long", phrase="binary", windows=LONGS)
    return map_batches(sources.select("id", "text", "wanted"), rows, schema)


class PhraseAutomaton:
    """Aho-Corasick automaton over words that finds where texts share a window with given phrases.

    Its patterns are the phrases cut into pieces of half a window: every window of a phrase holds a
    whole piece. From each piece found, the match is extended word by word in both directions.
    Each phrase comes with the id of the document that holds its windows first.
    """

    def __init__(self, phrases: Iterable[tuple[object, bytes]], window: int):
        self.window, self.letters, self.found = window, {}, ahocorasick.Automaton()
        self.phrases, size = [], window // 2
        pieces: dict[str, list[tuple[int, int]]] = {}
        for source, phrase in phrases:
            line = "".join([self._letter(w) for w in phrase.split()])
            for at in range(0, len(line) - size + 1, size):
                pieces.setdefault(line[at : at + size], []).append((len(self.phrases), at + size - 1))
            self.phrases.append((source, line))
        for piece, places in pieces.items():
            self.found.add_word(piece, places)
        self.found.make_automaton()

    def _letter(self, word: bytes) -> str:
        code = self.letters.setdefault(word, len(self.letters) + 1)
        return chr(code if code < 0xD800 else code + 0x800)

    def starts(self, words: list[bytes], before: object) -> np.ndarray:
        """Whether a window that a document before ``before`` holds starts at each possible place of a text."""
        letter = self.letters.get
        text = "".join([chr(c if c < 0xD800 else c + 0x800) for c in [letter(w, 0) for w in words]])
        out = np.zeros(max(0, len(words) - self.window + 1), bool)
        done: dict[tuple[int, int], int] = {}
        for end, places in self.found.iter(text):
            for number, at in places:
                source, phrase = self.phrases[number]
                shift = end - at
                if source >= before or done.get((number, shift), -1) >= end:
                    continue
                first, last = end, end + 1
                while first > max(0, shift) and text[first - 1] == phrase[first - 1 - shift]:
                    first -= 1
                stop = min(len(text), len(phrase) + shift)
                while last < stop and text[last] == phrase[last - shift]:
                    last += 1
                done[number, shift] = last - 1
                out[first : max(first, last - self.window + 1)] = True
        return out


def _locate(suspects: DataFrame, window: int) -> DataFrame:
    """The full result of each text that was given phrases of earlier documents; ``repeats`` tells if it repeats itself, too."""
    def shards(batch: pa.RecordBatch) -> Iterator[tuple[list[tuple[object, list[bytes], bool]], set[tuple[object, bytes]]]]:
        part, phrases, size = [], set(), 0
        for own_id, text, own, repeats in zip(batch[0].to_pylist(), batch[2].to_pylist(), batch[3], batch[4].to_pylist()):
            part.append((own_id, text.split(), repeats))
            new = set(zip(own.values.field(0).to_pylist(), own.values.field(1).to_pylist())) - phrases
            phrases |= new
            size += sum(p.count(b" ") + 1 for _, p in new)
            if size >= AUTOMATON_WORDS:
                yield part, phrases
                part, phrases, size = [], set(), 0
        if part:
            yield part, phrases

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        found = []
        for part, phrases in shards(batch):
            automaton = PhraseAutomaton(phrases, window)
            for own_id, words, repeats in part:
                again = automaton.starts(words, own_id)
                if repeats:
                    again |= repeated_windows(word_hashes(words), window)
                found.append(removal(words, again, window))
        yield {"id": batch[0], "text_key": batch[1], "removed": [n for n, _ in found], "kept": [k for _, k in found]}

    schema = fields(id=suspects.schema["id"].dataType, text_key="long", removed="long", kept="string")
    return map_batches(suspects.select("id", "text_key", "text", "phrases", "repeats"), rows, schema)


def remove_repeated_phrases(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Per row: ``id_col``, ``n_words``, ``n_removed`` and ``kept_sha256``.

    Words are runs of bytes without ASCII white space, taken as they are. A word is removed if it
    lies in a window of ``window`` words that also starts earlier: in a row with a smaller id or
    earlier in the same row. ``kept_sha256`` is the digest of the other words joined by one space.
    Null texts have no words. Rows that share an id don't repeat one another, and a row with a null
    id is only searched for its own repeats. Other columns are ignored.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"window must be over {ANCHOR_WORDS} words")
    text = text_bytes(text_col)
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    alone = store_rows(_scan(docs, window), "phrase-scan")
    repeats = (F.col("n_removed") > 0).alias("repeats")
    anchors = alone.where("id is not null").select("id", "text_key", repeats, F.explode("anchors").alias("anchor"))
    # An anchor that only copies of one text hold leads to no other text.
    common = anchors.groupBy("anchor").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a < b").select("anchor")
    keys = ["id", "text_key"]
    firsts = alone.where("id is not null").groupBy("text_key", "n_words", "kept_sha256").agg(F.min("id").alias("id"))
    firsts = store_rows(firsts.select(*keys), "phrase-first-texts")
    with_common = anchors.join(common, "anchor").groupBy(*keys).agg(F.collect_set("anchor").alias("anchors"), F.max("repeats").alias("repeats"))
    suspects = store_rows(docs.join(with_common.join(firsts, keys, "left_semi"), keys), "phrase-texts")

    windows = store_rows(_window_rows(suspects, window), "phrase-windows")
    confirmed = windows.groupBy("a", "b").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id < last")
    wanted = confirmed.groupBy("id").agg(F.collect_set("a").alias("wanted"))
    phrases = store_rows(_phrases(suspects.join(wanted, "id"), window), "phrases")

    places = phrases.select("source", "start", F.explode("windows").alias("a"))
    routes = windows.join(places, "a").where("source < id").select("id", "source", "start").distinct()
    routes = store_rows(routes, "phrase-routes")
    # By far the most rows, and not needed to locate the phrases.
    drop_stored(windows)
    given = routes.join(phrases.select("source", "start", "phrase"), ["source", "start"])
    given = given.groupBy("id").agg(F.collect_set(F.struct("source", "phrase")).alias("phrases"))
    located = _locate(suspects.select(*keys, "text", "repeats").join(given, "id"), window)
    done = firsts.withColumn("is_first", F.lit(True)).join(located.dropDuplicates(keys), keys, "left")
    copy = F.col("id").isNotNull() & F.col("is_first").isNull() & (F.col("n_words") >= window)
    return alone.drop("anchors").join(done, keys, "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", "n_removed")).alias("n_removed"),
        F.when(copy, hashlib.sha256().hexdigest()).otherwise(F.coalesce("kept", "kept_sha256")).alias("kept_sha256"),
    )
