"""Languages of texts by a linear-chain conditional random field over their words.

Every word gets a score for each language from its beginning, its ending, its letter trigrams and,
if it is a frequent one, from itself. Learned transitions say how often a language goes on from one
word to the next, so forward-backward labels words of mixed texts by their surroundings too. Where a
script has no spaces between words, short pieces of its text stand for them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import text_or_empty, uniform

UNDETERMINED = "und"
MARKS = b".,;:!?()[]{}\"'|-_*#<>/\\=+0123456789"
#: Bytes that a word has at most. Longer runs are cut into several words, between characters.
WORD_BYTES = 20
WORD = re.compile(rb"\S{1,%d}(?![\x80-\xbf])" % WORD_BYTES)
FEATURE_BITS = 16
LEXICON_WORDS = 5000
#: Words of one stretch in the mixed texts made for training, and stretches per text.
STRETCH, STRETCHES = 25, 8
TRAINING_STEPS, LEARNING_RATE = 25, 0.4
#: Longer texts go through forward-backward in windows of this many words.
WINDOW = 1 << 12
#: Words put through forward-backward together, and distinct words remembered in a task.
WORDS_AT_ONCE, REMEMBERED = 1 << 18, 400_000
FEATURES_AT_ONCE = 1 << 15


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class LanguageField:
    """The conditional random field: labels, feature weights, lexicon and transitions."""

    def __init__(self, labels: list[str], lexicon: np.ndarray):
        self.labels, self.lexicon = labels, lexicon
        self.weights = np.zeros(((1 << FEATURE_BITS) + 1 + len(lexicon), len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)

    @classmethod
    def trained(cls, texts: list[bytes], languages: list[str], seed: int = 3) -> LanguageField:
        """Fit to texts of one language each, cut up and joined into mixed ones.

        A language without any word in ``texts`` is none of the labels.
        """
        words = [words_of(text) for text in texts]
        common = Counter(word.strip(MARKS) for text in words for word in text).most_common(LEXICON_WORDS)
        lexicon = np.unique(_word_hashes(_letters([word for word, n in common if n > 1 and word])))
        field = cls(sorted({language for text, language in zip(words, languages) if text}), lexicon)
        stretches = [
            (stretch, field.labels.index(language)) for stretch, language in _stretches(words, languages)
        ]
        order = np.random.default_rng(seed).permutation(len(stretches))
        # The last text is filled up with stretches of the first ones.
        order = np.resize(order, -(-len(order) // STRETCHES) * STRETCHES)
        if len(order):
            types: dict[bytes, int] = {}
            ids = [[types.setdefault(w, len(types)) for w in stretches[i][0]] for i in order]
            shape = (-1, STRETCH * STRETCHES)
            truth = np.repeat([stretches[i][1] for i in order], STRETCH).reshape(shape)
            field._fit(field.features(list(types)), np.array(ids).reshape(shape), truth)
        return field

    def _fit(self, features: np.ndarray, ids: np.ndarray, truth: np.ndarray) -> None:
        """Gradient ascent of the labels' log-likelihood, with steps that shrink per weight."""
        count = len(self.labels)
        texts, length = ids.shape
        right = np.eye(count, dtype=np.float32)[truth]
        right_steps = np.einsum("nti,ntj->ij", right[:, :-1], right[:, 1:])
        squares, step_squares = np.full_like(self.weights, 1e-6), np.full((count, count), 1e-6)
        for _ in range(TRAINING_STEPS):
            emissions = np.exp(self._scores(features))[ids]
            steps = np.exp(self.transitions)
            ahead = np.empty_like(emissions)
            ahead[:, 0] = emissions[:, 0] / emissions[:, 0].sum(1, keepdims=True)
            for t in range(1, length):
                now = (ahead[:, t - 1] @ steps) * emissions[:, t]
                ahead[:, t] = now / now.sum(1, keepdims=True)
            back, marginals = np.ones((texts, count), np.float32), np.empty_like(emissions)
            expected = np.zeros((count, count))
            marginals[:, -1] = ahead[:, -1]
            for t in range(length - 2, -1, -1):
                after = emissions[:, t + 1] * back
                scale = 1 / ((ahead[:, t] @ steps) * after).sum(1, keepdims=True)
                expected += (ahead[:, t] * scale).T @ after * steps
                back = after @ steps.T
                back /= back.sum(1, keepdims=True)
                now = ahead[:, t] * back
                marginals[:, t] = now / now.sum(1, keepdims=True)
            by_word = np.stack(
                [
                    np.bincount(ids.ravel(), (right - marginals)[..., k].ravel(), len(features))
                    for k in range(count)
                ],
                axis=1,
            )
            gradient = np.stack(
                [
                    np.bincount(
                        features.ravel(),
                        np.repeat(by_word[:, k], features.shape[1]),
                        len(self.weights),
                    )
                    for k in range(count)
                ],
                axis=1,
            )
            gradient = gradient / texts - 1e-4 * self.weights
            gradient[0] = 0  # stands for features that a word lacks
            squares += gradient**2
            self.weights += (LEARNING_RATE * gradient / np.sqrt(squares)).astype(np.float32)
            change = (right_steps - expected) / texts
            step_squares += change**2
            self.transitions += (LEARNING_RATE * change / np.sqrt(step_squares)).astype(np.float32)

    def features(self, words: list[bytes]) -> np.ndarray:
        """Rows of the weight table that apply to each word; 0 where a word has fewer."""
        words = [word.strip(MARKS) for word in words]
        letters = _letters(words)
        edged = np.pad(letters, ((0, 0), (1, 1)))
        edged[:, 0] = 1
        trigrams = edged[:, :-2] * 0x9E3779B1 + edged[:, 1:-1] * 0x85EBCA77 + edged[:, 2:] * 0xC2B2AE3D
        start = letters[:, 0] + (letters[:, 1] << 8)
        ends = [np.array([w[-n:] for w in words], "S4").view("<u4").astype(np.uint64) for n in (2, 4)]
        edges = [
            start * 0x27D4EB2F + 1,
            (start + (letters[:, 2] << 16) + (letters[:, 3] << 24)) * 0x165667B1 + 2,
            ends[0] * 0x2545F491 + 3,
            ends[1] * 0x369DEA0F + 4,
        ]
        hashed = np.column_stack([trigrams, *edges])
        hashed = ((hashed * 0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) + 1
        hashed[:, :WORD_BYTES][letters == 0] = 0
        hashed[letters[:, 0] == 0] = 0
        if not len(self.lexicon):
            return hashed
        whole = _word_hashes(letters)
        at = np.minimum(np.searchsorted(self.lexicon, whole), len(self.lexicon) - 1)
        known = np.where(self.lexicon[at] == whole, at + (1 << FEATURE_BITS) + 1, 0)
        return np.column_stack([hashed, known.astype(np.int32)])

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=1)
        return scores - scores.max(axis=1, keepdims=True)

    def emissions(self, words: list[bytes]) -> np.ndarray:
        """Each word's relative weight per language, from the word alone."""
        return np.maximum(np.exp(self._scores(self.features(words))), 1e-6)

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Every word's probability per language. Texts follow one another; none is empty."""
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        # At word t, the first active[t] texts of the order still go on.
        active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
        steps, ahead = np.exp(self.transitions), np.empty_like(emissions)
        now = np.full((len(lengths), len(self.labels)), 1 / len(self.labels), np.float32)
        for t in range(longest):
            at = starts[: active[t]] + t
            now = now[: active[t]] if t == 0 else now[: active[t]] @ steps
            now *= emissions[at]
            now /= now.sum(axis=1, keepdims=True)
            ahead[at] = now
        back = np.ones((len(lengths), len(self.labels)), np.float32)
        for t in range(longest - 1, -1, -1):
            at = starts[: active[t]] + t
            both = ahead[at] * back[: active[t]]
            both /= both.sum(axis=1, keepdims=True)
            ahead[at] = both
            before = (back[: active[t]] * emissions[at]) @ steps.T
            back[: active[t]] = before / before.sum(axis=1, keepdims=True)
        return ahead


def _stretches(texts: list[list[bytes]], languages: list[str]) -> Iterator[tuple[list[bytes], str]]:
    """All words in stretches of one language; short texts and ends of texts are joined.

    The last stretch of a language repeats its words until it is full.
    """
    rests: dict[str, list[bytes]] = defaultdict(list)
    for text, language in zip(texts, languages):
        whole = len(text) // STRETCH * STRETCH
        yield from ((text[i : i + STRETCH], language) for i in range(0, whole, STRETCH))
        rests[language] += text[whole:]
    for language, rest in rests.items():
        for i in range(0, len(rest), STRETCH):
            part = rest[i : i + STRETCH]
            yield (part * STRETCH)[:STRETCH], language


def _letters(words: list[bytes]) -> np.ndarray:
    return (
        np.array(words or [b""], f"S{WORD_BYTES}")
        .view(np.uint8)
        .reshape(-1, WORD_BYTES)
        .astype(np.uint64)[: len(words)]
    )


def _word_hashes(letters: np.ndarray) -> np.ndarray:
    powers = np.array([pow(0x100000001B3, i, 1 << 64) for i in range(1, WORD_BYTES + 1)], np.uint64)
    return (letters * powers).sum(axis=1)


def trained_field(
    docs: DataFrame,
    training_texts: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageField:
    """Fit a field to a bounded sample of labelled texts, all languages alike.

    About ``training_texts`` rows take part, with their whole texts. Rows without a text or a language
    teach nothing.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(language_col).cast("string").alias("language"),
    ).where("text IS NOT NULL AND language IS NOT NULL")
    sizes = dict(map(tuple, labelled.groupBy("language").count().collect()))
    if not sizes:
        return LanguageField([], np.empty(0, np.uint64))
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("language")]
    chosen = uniform(F.lit("sample"), F.col("id")) * size < training_texts / len(sizes)
    rows = labelled.where(chosen).select("text", "language").limit(2 * training_texts).collect()
    return LanguageField.trained([r.text.encode() for r in rows], [r.language for r in rows])


def with_language(docs: DataFrame, field: LanguageField, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: the prediction for each whole text.

    Its fields: ``language`` (of the most words, by their probabilities), ``score`` (that share, 0 to
    1) and ``shares``, every language's share. Of equally likely languages the first by name is
    taken. Texts that are null or hold no letter are ``und`` with score 0.
    """

    @F.arrow_udf("array<float>")
    def shares(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.empty((0, len(field.labels)), np.float32), *_shares(texts, field)])
        offsets = np.arange(0, found.size + 1, len(field.labels), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    none = F.lit(None).cast("struct<language:string,score:double,shares:map<string,double>>")
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("language"),
        F.lit(0.0).alias("score"),
        F.create_map().cast("map<string,double>").alias("shares"),
    )
    if not field.labels:
        return docs.withColumn("language", F.coalesce(none, undetermined))
    has_letter = text_or_empty(text_col).rlike(r"\p{L}")
    labels = F.array(*map(F.lit, field.labels))
    found = docs.withColumn("language", shares(text_or_empty(text_col).cast("binary")))
    best: Column = F.array_max("language")
    return found.withColumn(
        "language",
        F.when(
            has_letter,
            F.struct(
                F.element_at(labels, F.array_position("language", best).cast("int")).alias("language"),
                F.least(best.cast("double"), F.lit(1.0)).alias("score"),
                F.map_from_arrays(labels, F.col("language").cast("array<double>")).alias("shares"),
            ),
        ).otherwise(undetermined),
    )


def _shares(texts: pa.Array, field: LanguageField) -> Iterator[np.ndarray]:
    """Mean marginals of each text, a group of texts at a time; a text without words gets zeros."""
    remembered = _Emissions(field)
    group, size = [], 0
    for text in texts:
        group.append(words_of(text.as_py()))
        size += len(group[-1])
        if size > WORDS_AT_ONCE:
            yield _group_shares(group, remembered)
            group, size = [], 0
    yield _group_shares(group, remembered)


class _Emissions:
    """Emissions by word, computed once for each distinct word."""

    def __init__(self, field: LanguageField):
        self.field, self.at = field, {}
        self.table = np.empty((0, len(field.labels)), np.float32)

    def learn(self, group: list[list[bytes]]) -> None:
        if len(self.at) > REMEMBERED:
            self.at, self.table = {}, self.table[:0]
        new = list(set().union(*group).difference(self.at))
        self.at.update(zip(new, range(len(self.at), len(self.at) + len(new))))
        parts = (new[i : i + FEATURES_AT_ONCE] for i in range(0, len(new), FEATURES_AT_ONCE))
        self.table = np.concatenate([self.table, *map(self.field.emissions, parts)])


def _group_shares(group: list[list[bytes]], remembered: _Emissions) -> np.ndarray:
    remembered.learn(group)
    windows = [
        (owner, words[start : start + WINDOW])
        for owner, words in enumerate(group)
        for start in range(0, len(words), WINDOW)
    ]
    sums = np.zeros((len(group), len(remembered.field.labels)))
    if windows:
        lengths = np.array([len(words) for _, words in windows])
        every = (remembered.at[word] for _, words in windows for word in words)
        ids = np.fromiter(every, np.int64, lengths.sum())
        marginals = remembered.field.marginals(remembered.table[ids], lengths)
        starts = np.cumsum(lengths) - lengths
        by_window = np.add.reduceat(marginals, starts, axis=0, dtype=np.float64)
        np.add.at(sums, [owner for owner, _ in windows], by_window)
    return (sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32)
