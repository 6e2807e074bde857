"""Token ids of whole texts from a public tokenizer's file, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

#: A single space between two characters that aren't white space always separates two tokens.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACES = re.compile(r"\s | \s|^ | $")
#: Marks that follow a word and never join its tokens.
ENDING_MARKS = ".,;:!?*&%$#@/|()[]{}<>=+~^-"
#: A word that ends a line and one that begins the next: nothing joins across the line break.
TWO_LINES = re.compile(r"([^\W\d_]+)([{0}]*\n)([^\W\d_]+)([{0}]*)".replace("{0}", re.escape(ENDING_MARKS)))
#: Characters of a text that are split into words at a time.
SLICE = 1 << 20
#: Words whose ids a Python worker remembers; past this number it starts afresh.
REMEMBERED = 500_000
WORDS_AT_ONCE = 500


class WordEncoder:
    """Encodes texts word by word, exactly as the tokenizer encodes them whole.

    Ids come as little-endian unsigned 32-bit integers. Works for tokenizers that never let a token
    reach over a single space, as byte-level and word-end vocabularies do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.after_space: dict[str, bytes] = {}
        self.at_start: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """This Python worker's encoder for ``path``; it outlives the task."""
        encoders = vars(sys.modules.setdefault("shared_encoders", ModuleType("shared_encoders")))
        if path not in encoders:
            encoders[path] = cls(path)
        return encoders[path]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order.

        The tokenizer is quickest with many words at once, so short texts are read together.
        """
        group, size = [], 0
        for text in texts:
            if len(text) > SLICE:
                yield from self._encode(group)
                yield b"".join(ids for part in _slices(text) for ids in self._encode([part]))
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > SLICE:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [(BETWEEN_WORDS.split if OTHER_SPACES.search(text) else _split_at_spaces)(text) for text in texts]
        firsts = [text.pop(0) for text in words]
        known = self.after_space
        if len(known) > REMEMBERED:
            known.clear()
        if len(self.at_start) > REMEMBERED // 5:
            self.at_start.clear()
        new = set().union(*words).difference(known)
        self._learn_starts(firsts)
        if new:
            self._learn_words(new)
        for first, text in zip(firsts, words):
            yield self.at_start[first] + b"".join(map(known.__getitem__, text))

    def _learn_starts(self, words: Iterable[str]) -> None:
        """Learn words that no space precedes, or that hold their own."""
        new = list(set(words).difference(self.at_start))
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[start : start + WORDS_AT_ONCE], self.at_start, "")

    def _learn_words(self, new: set[str]) -> None:
        known, plain, joined, other = self.after_space, set(), [], []
        for word in new:
            stem = word.rstrip(ENDING_MARKS)
            if stem.isalpha():
                if len(stem) < len(word):
                    joined.append((word, stem, (word[len(stem) :],)))
            elif lines := TWO_LINES.fullmatch(word):
                stem, *rest = lines.groups("")
                joined.append((word, stem, rest))
            else:
                other.append(word)
                continue
            if stem not in known:
                plain.add(stem)
        plain = list(plain)
        for start in range(0, len(plain), WORDS_AT_ONCE):
            self._learn_together(plain[start : start + WORDS_AT_ONCE])
        for start in range(0, len(other), WORDS_AT_ONCE):
            self._learn(other[start : start + WORDS_AT_ONCE], known, " ")
        self._learn_starts(part for _, _, rest in joined for part in rest)
        starts = self.at_start
        for word, stem, rest in joined:
            known[word] = known[stem] + b"".join([starts[part] for part in rest])

    def _learn_together(self, words: list[str]) -> None:
        """Encode many plain words as one text and part its ids by word."""
        found = self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
        word_of = np.array(found.word_ids, np.int64)
        if not len(word_of) or word_of[-1] != len(words) - 1:
            # Normalising took a word apart, as it does with some accented capitals.
            return self._learn(words, self.after_space, " ")
        ids = np.array(found.ids, "<u4").tobytes()
        ends = (4 * np.searchsorted(word_of, np.arange(len(words)), side="right")).tolist()
        start = 0
        for word, end in zip(words, ends):
            self.after_space[word] = ids[start:end]
            start = end

    def _learn(self, words: list[str], known: dict[str, bytes], before: str) -> None:
        found = self.tokenizer.encode_batch_fast(
            [before + word for word in words], add_special_tokens=False
        )
        for word, encoding in zip(words, found):
            known[word] = np.array(encoding.ids, "<u4").tobytes()


def _split_at_spaces(text: str) -> list[str]:
    return text.split(" ")


def _slices(text: str) -> Iterator[str]:
    """Parts of about a million characters, cut in front of a space between two words."""
    start = 0
    while len(text) - start > SLICE:
        cut = BETWEEN_WORDS.search(text, start + SLICE)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
