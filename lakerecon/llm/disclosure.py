"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Other words may still
reveal one of them, such as the name that always stands beside a phone number. How much a term
reveals is estimated from the corpus: the pointwise mutual information of term and entity, as a
share of the information that names the entity. One text alone shows no link between the two, so thin
evidence counts for less. Terms above a threshold are removed as well, or generalised if they are
written like a name.

Terms stay in Spark tables of any size: each text is handed only those that it has itself, and only
the places of terms move between tasks, not the texts.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.llm.arrays import fields
from lakerecon.session import store_rows

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can't start inside a number, so longer runs of digits are tried once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
# Words on either side of an entity that may reveal it.
NEAR_WORDS = 20
# Texts with the same words this close to an entity on either side are copies and count as one context.
CONTEXT_WORDS = 5
# Share of an entity's information that a term may reveal.
THRESHOLD = 0.8
# Most rows that a task holds as Python objects at a time.
FRAME_ROWS = 50_000
# Bits of a term filter: 4 MB. Its parts have as many bits as Spark's bitmaps.
FILTER_BITS, PART_BITS = 1 << 25, 1 << 15
SPAN = T.ArrayType(fields(kind="integer", first="integer", last="integer"))


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """As ``EMAIL`` finds them from left to right, but starting from each "@"."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        at += 1
        if found:
            yield found.span()
            done = at = found.end()


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each piece of personal data, by kind, then start."""
    out = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text) is None:
        return out
    for m in IP.finditer(text):
        if all(int(part) <= 255 if len(part) < 4 else not part.strip("0") or int(part.lstrip("0")[:4]) <= 255 for part in m[0].split(".")):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append((3, *m.span()))
    return out


def near_entities(text: str) -> dict[str, tuple[str, set[str]]]:
    """For each entity of a text the words around its first place, and the terms near any of its places."""
    spans = personal_spans(text)
    if not spans:
        return {}
    found = list(TERM.finditer(text))
    starts, ends, terms = [m.start() for m in found], [m.end() for m in found], [m[0].lower() for m in found]
    out: dict[str, tuple[str, set[str]]] = {}
    for kind, a, b in spans:
        before, after = bisect_right(ends, a), bisect_left(starts, b)
        near = lambda n: terms[max(0, before - n) : before] + terms[after : after + n]
        entity = text[a:b].lower() if kind < 2 else "".join(DIGIT.findall(text[a:b]))
        out.setdefault(f"{kind}:{entity}", (" ".join(near(CONTEXT_WORDS)), set()))[1].update(near(NEAR_WORDS))
    return out


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of bounded size, as a single batch of texts may have millions of terms."""
    rows = iter(rows)
    while part := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(part, columns=columns)


def _contexts(texts: DataFrame) -> DataFrame:
    """Terms near entities: hashes of the entity and its context, and the term, once per text.

    Each entity of a text also has a row without a term.
    """

    def near(text: str) -> Iterator[tuple]:
        for entity, (context, terms) in near_entities(text).items():
            keys = [xxhash.xxh3_64_intdigest(x) - (1 << 63) for x in (entity, context)]
            yield from [(*keys, term) for term in (None, *terms)]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield from _frames((row for text in frame["text"] for row in near(text)), ["entity", "context", "term"])

    return texts.mapInPandas(rows, fields(entity="long", context="long", term="string"))


def term_filter(terms: DataFrame) -> Callable[[str], bool]:
    """Tells of a word whether it may be one of the terms. All terms pass, and few other words unless terms are many."""
    place = F.crc32(F.col("term").cast("binary")) % FILTER_BITS
    bitmap = F.bitmap_construct_agg(place % PART_BITS).alias("bits")
    parts = terms.groupBy(F.floor(place / PART_BITS).alias("part")).agg(bitmap).collect()
    bits = bytearray(FILTER_BITS // 8)
    for part, found in parts:
        bits[part * PART_BITS // 8 : (part + 1) * PART_BITS // 8] = found

    def may_be(word: str) -> bool:
        at = zlib.crc32(word.encode()) % FILTER_BITS
        return bits[at >> 3] >> (at & 7) & 1 == 1

    return may_be


def _term_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms, and few other words, with the number of texts they occur in, a row per batch of texts."""
    may_be = term_filter(terms)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            seen: Counter = Counter()
            for text in frame["text"]:
                seen.update(set(TERM.findall(text.lower())))
            yield from _frames(((word, n) for word, n in seen.items() if may_be(word)), ["term", "texts"])

    return texts.mapInPandas(rows, fields(term="string", texts="long"))


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """For each text that has some of the terms: its ``_key``, and ``_named``, their spans in order."""
    may_be = term_filter(terms)

    def places(key: str, text: str) -> Iterator[tuple]:
        own = set(filter(may_be, set(TERM.findall(text.lower()))))
        for m in TERM.finditer(text) if own else ():
            if m[0].lower() in own:
                yield key, m[0].lower(), *m.span()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = (row for key, text in zip(frame["_key"], frame["text"]) for row in places(key, text))
            yield from _frames(found, ["_key", "term", "first", "last"])

    found = texts.select(_text_key("text").alias("_key"), "text").mapInPandas(
        rows, fields(_key="string", term="string", first="integer", last="integer")
    )
    span = F.struct(F.lit(len(KINDS)).alias("kind"), "first", "last")
    return found.join(terms, "term", "left_semi").groupBy("_key").agg(F.array_sort(F.collect_set(span)).alias("_named"))


def revealing_terms(docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Terms (column ``term``, in lower case) that reveal some entity beyond the threshold.

    With N texts, an entity in e of them, a term in t and both near each other in b, the share is
    log(N b / (e t)) / log(N / e). It is 1 if the term occurs with the entity only. In c different
    contexts, b counts for (c - 1) / c of its number: what the other contexts tell about each one.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    near = store_rows(_contexts(texts), "entity-contexts")
    once = near.where("term is not null").groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    pairs = once.groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("both"))
    # A single context counts for nothing.
    pairs = store_rows(pairs.where("contexts > 1"), "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term")
    near_terms = pairs.select("term").distinct()
    counts = _term_counts(texts, near_terms).join(near_terms, "term", "left_semi")
    counts = counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    sizes = near.where("term is null").groupBy("entity").agg(F.count("*").alias("entities"))
    n = float(texts.count())
    both = F.col("both") * (F.col("contexts") - 1) / F.col("contexts")
    share = F.log(n * both / (F.col("entities") * F.col("texts"))) / F.log(n / F.col("entities"))
    known = pairs.join(counts, "term").join(sizes, "entity").where(F.col("entities") < n)
    return known.where(share >= threshold).select("term").distinct()


@F.pandas_udf(SPAN)
def _base_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(kind=k, first=a, last=b) for k, a, b in personal_spans(t)] for t in texts])


def _text(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def _text_key(column: str) -> Column:
    """Only equal texts share it, so that they may share spans."""
    return F.md5(_text(column))


def with_term_spans(rows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_named`` to rows with the ``_key`` of a text of ``docs``: the spans of its revealing terms, null if it has none."""
    terms = store_rows(revealing_terms(docs, text_col), "revealing-terms")
    if terms.isEmpty():
        return rows.withColumn("_named", F.lit(None).cast(SPAN))
    # Stored, its size is known: if it is small, the rows stay where they are.
    named = store_rows(_term_spans(docs.select(_text(text_col).alias("text")), terms), "term-spans")
    return rows.join(named, "_key", "left")


def mark_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and ``found``, the spans of its whole text.

    Kinds are 0 to 3 as in ``KINDS``, and 4 for revealing terms; spans are in order of kind, then start.
    Offsets are code points, the end exclusive. Spans of different kinds may overlap. Null texts
    count as empty; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), _text_key(text_col).alias("_key"), _base_spans(_text(text_col)).alias("_spans"))
    found = with_term_spans(rows, docs, text_col)
    return found.select(F.col("_id").alias(id_col), F.concat("_spans", F.coalesce("_named", F.array().cast(SPAN))).alias("found"))


def clean_text(text: str, spans: list) -> str:
    """The text with personal data named by kind, and with revealing terms generalised or removed."""
    out, done = [], 0
    for first, last, kind in sorted((s["first"], s["last"], s["kind"]) for s in spans):
        if last <= done:
            continue
        if first >= done:
            out.append(text[done:first])
            name = "[NAME]" if text[first].isupper() else ""
            out.append(name if kind == 4 else f"[{KINDS[kind].upper()}]")
        done = last
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data and revealing terms taken out of the text.

    Null texts stay null, and texts without such data stay as they are.
    """

    # Finds and cleans in one step: two would take two Python workers per task, which stay in memory.
    @F.pandas_udf("string")
    def clean(texts: pd.Series, named: pd.Series) -> pd.Series:
        def cleaned(text: str | None, terms: list | None) -> str | None:
            spans = [dict(kind=k, first=a, last=b) for k, a, b in personal_spans(text or "")]
            spans += [] if terms is None else list(terms)
            return clean_text(text, spans) if spans else text

        return pd.Series([cleaned(*row) for row in zip(texts, named)], dtype=object)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), _text_key(text_col).alias("_key"))
    found, text = with_term_spans(rows, docs, text_col), F.col("_row")[text_col]
    return found.select(*[clean(text, "_named").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])
