"""Token ids of texts from a tokenizer file, encoding each distinct word of a task once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakerecon.llm.arrays import Memo

# Words that a process has learned before it starts afresh.
LEARNED_WORDS = 1_000_000


def tokenizer_file(name: str) -> str:
    """Path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCodes(Memo):
    """Numbers words as they are first looked up; ``new`` lists those not encoded yet.

    ``ids`` holds the token ids of all words in that order, ``ends`` where each word's end there.
    """

    def __init__(self) -> None:
        super().__init__()
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new: list[bytes] = []
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        code = self[word] = len(self)
        return code


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins tokens across white space.

    Such a tokenizer gives a text the ids of its words, one after another, so a word that was
    seen before needs no second encoding. If it ignores case, words count as seen in any case. If it
    parts letters from a punctuation mark after them, a word ends there too, so that it is learned
    once and not with every mark. Texts with one of its special tokens keep their case and words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        form = self.tokenizer.normalizer
        self.caseless = form is not None and form.normalize_str("A") == "a"
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(re.escape(m) for m in punctuation if self._parts(m))
        self.codes = WordCodes()

    def _parts(self, mark: str) -> bool:
        """Whether a letter before the mark stands alone, at the end of a word and inside it."""
        form, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if cut is None:
            return False
        found = [f"a{mark}{end}" for end in ("", "b", "1", mark)]
        return all(cut.pre_tokenize_str(form.normalize_str(t) if form else t)[0][0] == "a" for t in found)

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        """Each text's words. Blank texts and white space at either end give empty ones, which have no ids."""
        whole = pa.array(texts, pa.binary()).view(pa.string())
        words = pc.ascii_lower(whole) if self.caseless else whole
        if self.marks:
            words = pc.replace_substring_regex(words, pattern=f"([A-Za-z])([{self.marks}])", replacement=r"\1 \2")
        if self.special:
            words = pc.if_else(pc.match_substring_regex(whole, self.special, ignore_case=True), whole, words)
        return pc.ascii_split_whitespace(words)

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode(
            [w.decode("utf-8", "replace") for w in words], is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        known = self.codes
        known.ids = np.concatenate((known.ids, np.array(found.ids, np.uint32)))
        known.ends = np.concatenate((known.ends, known.ends[-1] + np.cumsum(counts)))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the number of ids of each text."""
        self.codes.take_up()
        if len(self.codes) > LEARNED_WORDS:
            self.codes.clear()
        split = self._words(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        if self.codes.new:
            self._learn(self.codes.new)
            self.codes.new = []
        sizes = self.codes.ends[codes + 1] - self.codes.ends[codes]
        ends = np.cumsum(sizes)
        place = np.repeat(self.codes.ends[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        word_ends = np.cumsum(split.value_lengths().to_numpy(), dtype=np.int64)
        text_ends = np.concatenate(([0], ends))[word_ends]
        return self.codes.ids[place], np.diff(text_ends, prepend=0)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file, with the words it has learned."""
    return WordTokenizer(path)
