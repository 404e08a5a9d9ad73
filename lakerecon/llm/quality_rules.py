"""Quality of documents by weak supervision: rules vote or abstain, and their accuracies are estimated.

No rule decides alone: every fault is looked for by two rules or more, and a rule that votes "bad" can be
outvoted by the others. Spark counts how often each combination of votes occurs, expectation
maximisation fits how each class of document makes each rule vote, and a document is kept if it is
probably clean. The combinations are few however many documents there are, so only they reach the driver.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import Memo, fields, text_bytes

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
# ASCII characters that are neither letters nor digits, white space included.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
REPEAT_WINDOW = 5
# Variety is judged in blocks of this many words or bytes, as longer texts repeat more of themselves.
BLOCK_WORDS, BLOCK_BYTES = 1000, 8192
# Common English insults.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin degenerate disgusting dumbass filthy fool idiot idiotic imbecile "
    "jackass jerk loser lowlife moron moronic parasite pathetic pig rat retard scum scumbag slut stupid swine trash "
    "vermin whore worthless"
).split()
_SHOUTED = re.compile(rb"[A-Z]{4,}")
_INSULT = re.compile(rb"\b(?:" + "|".join(INSULTS).encode() + rb")\b")
COUNTS = fields(
    n_words="long",
    word_chars="long",
    n_symbols="long",
    n_dup_lines="long",
    n_repeat_words="long",
    n_lines="long",
    n_distinct_words="long",
    n_capitals="long",
    n_insults="long",
    n_insult_kinds="long",
    n_shouted="long",
    n_alphanumeric="long",
    n_bytes="long",
    n_packed_bytes="long",
)


@dataclass(frozen=True)
class Rule:
    """Votes "bad" above ``bad`` and "good" up to ``good``; in between and on null it abstains."""

    name: str
    value: str
    good: float
    bad: float
    faults: tuple[str, ...]
    # Expected share of bad votes on documents without such a fault.
    alarms: float = 0.02


# Short texts have too few words to judge their variety.
VARIED_WORDS = 50
RULES = (
    Rule("symbols", "n_symbols / nullif(n_words, 0)", 0.02, 0.1, ("markup",)),
    Rule("punctuation", "1 - n_alphanumeric / nullif(word_chars, 0)", 0.06, 0.12, ("markup",)),
    Rule("long_words", "word_chars / nullif(n_words, 0)", 8, 12, ("markup",)),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", 0.05, 0.3, ("repetition",)),
    Rule("repeated_words", "n_repeat_words / nullif(n_words, 0)", 0.05, 0.2, ("repetition",)),
    Rule("few_words", f"if(n_words >= {VARIED_WORDS}, 1 - n_distinct_words / least(n_words, {BLOCK_WORDS}), null)", 0.75, 0.9, ("vocabulary",), 0.001),
    Rule("packs_well", f"if(n_words >= {VARIED_WORDS}, 1 - n_packed_bytes / least(n_bytes, {BLOCK_BYTES}), null)", 0.65, 0.75, ("repetition", "vocabulary")),
    Rule("capitals", "n_capitals / nullif(word_chars, 0)", 0.1, 0.3, ("shouting",)),
    Rule("shouted_words", "n_shouted / nullif(n_words, 0)", 0.05, 0.2, ("shouting",)),
    Rule("kinds_of_insult", "n_insult_kinds", 1, 2, ("insults",)),
    Rule("insults", "n_insults / nullif(n_words, 0)", 0.001, 0.004, ("insults",)),
)
# A document is clean or has one main fault.
CLASSES = ("clean", *dict.fromkeys(fault for rule in RULES for fault in rule.faults))
# Expected share of bad votes on documents with a rule's fault. Expectations count as this share of
# all documents when accuracies are fitted.
HITS, PRIOR = 0.9, 0.1


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in five-word windows found twice or more."""
    windows = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, upto = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + REPEAT_WINDOW - max(at, upto)
            upto = at + REPEAT_WINDOW
    return covered


def least_varied(text: Sequence, size: int, variety: Callable[[Sequence], int]) -> int:
    """Variety of the block that has the least. The last block ends with the text and may overlap."""
    last = max(len(text) - size, 0)
    return min(variety(text[at : at + size]) for at in (*range(0, last, size), last))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers that the rules look at, in the order of ``COUNTS``."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    insults = _INSULT.findall(text.lower())
    return (
        len(words),
        len(text.translate(None, CONTINUATION + SPACES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        least_varied(words, BLOCK_WORDS, lambda block: len(set(block))),
        len(text) - len(text.translate(None, CAPITALS)),
        len(insults),
        len(set(insults)),
        len(_SHOUTED.findall(text)),
        len(text.translate(None, CONTINUATION + PUNCTUATION)),
        len(text),
        least_varied(text, BLOCK_BYTES, lambda block: len(zlib.compress(block, 1))),
    )


@F.pandas_udf(COUNTS)
def _counts(texts: pd.Series) -> pd.DataFrame:
    Memo.put_away()
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS.names, dtype="int64")


# Keeps the optimizer from counting once more for a filter on the result, in a second Python worker per task.
_counts = _counts.asNondeterministic()


def vote_code() -> Column:
    """All votes as one number in base 3, a digit per rule: 0 bad, 1 abstained, 2 good."""
    code = F.lit(0)
    for k, rule in enumerate(RULES):
        vote = F.expr(f"case when {rule.value} > {rule.bad} then 0 when {rule.value} <= {rule.good} then 2 else 1 end")
        code = code + vote * 3**k
    return code


def clean_probabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each combination of votes is clean, by expectation maximisation.

    Every class but the first has a fault that some rules look for. What is expected of the rules
    keeps the fit from swapping the classes. A rule that abstains says nothing for or against a class.
    """
    votes = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    chosen = (votes[:, :, None] == (0, 2)).astype(float)
    bad = np.array([[HITS if name in rule.faults else rule.alarms for rule in RULES] for name in CLASSES])
    likely = np.stack((bad, 1 - bad), axis=2)
    expected = PRIOR * max(counts.sum(), 1) * likely
    share = np.full(len(CLASSES), 1 / len(CLASSES))
    for _ in range(rounds):
        joint = np.log(share) + np.einsum("crv,krv->ck", chosen, np.log(likely))
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        belief = joint / joint.sum(axis=1, keepdims=True)
        weight = belief * counts[:, None]
        likely = np.einsum("ck,crv->krv", weight, chosen) + expected
        likely /= likely.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=0) + 1) / (weight.sum() + len(CLASSES))
    return belief[:, 0]


def rate_documents(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``quality``: the counts of ``COUNTS``, ``base_failed``, ``clean`` (a probability) and ``kept``.

    Words are runs without ASCII white space. ``base_failed`` marks texts of fewer than 10 words or
    with over a fifth of their words in repeated five-word windows; they are never kept. The others
    are kept if ``clean`` is ``least`` or more. Null texts have no words. All columns and rows stay,
    and a column named ``quality`` is replaced.
    """
    spark, text = docs.sparkSession, F.col(text_col)
    counted = lambda df: df.select("*", "_counts.*").withColumn("_code", vote_code())
    seen = counted(docs.select(_counts(text_bytes(text)).alias("_counts"))).groupBy("_code").agg(F.count("*").alias("n"))
    # At most 3 to the power of the number of rules, 177,147.
    seen = seen.toPandas()
    clean = clean_probabilities(seen["_code"].to_numpy(np.int64), seen["n"].to_numpy(float))
    model = spark.createDataFrame(
        [(int(c), float(p)) for c, p in zip(seen["_code"], clean)], fields(_code="integer", clean="double")
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rated = counted(docs.select(row, _counts(text_bytes(text)).alias("_counts"))).join(F.broadcast(model), "_code")
    quality = F.struct(
        *COUNTS.names, failed.alias("base_failed"), "clean", (~failed & (F.col("clean") >= least)).alias("kept")
    )
    return rated.select("_row", quality.alias("_quality")).select(
        *[F.col("_row")[c].alias(c) for c in docs.columns if c != "quality"], F.col("_quality").alias("quality")
    )
