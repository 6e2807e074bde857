"""Log-likelihoods of whole documents under a gated recurrent network with a class-factored output.

The next word's probability is that of its class, times that of the word within its class. The network
gives the first for all classes, and the second for the most frequent words. Other words share their
class's probability in proportion to their counts in the training texts. So the network stays small
however many words the corpus has, and every word's count still comes from all training texts.

All training texts also teach the network, in tasks that each learn from their own part of them. After
every pass the tasks' weights are averaged, and the next pass starts from that average.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from refinery.llm.staging import staged, text_or_empty

#: The end of a document, counted and predicted like a word. No word is empty.
END = b""
#: Words that the network predicts one by one, and words that tasks hold with their counts.
OUTPUT_WORDS, HELD_WORDS = 4096, 150_000
OUTPUT_CLASSES, OTHER_CLASSES = 48, 16
HIDDEN = 24
#: Training: texts side by side, words per step back through time, passes and step size.
LANES, WINDOW, PASSES, LEARNING_RATE = 256, 20, 3, 0.08
#: Words that make a training task of their own worth its weights, and parts that weights travel in.
TASK_WORDS, WEIGHT_PARTS = 1 << 20, 64
LEARNED = ("inputs", "recurrent", "class_weights", "class_bias", "word_weights", "word_bias")
#: Words scored together, and distinct words counted before they leave a task.
WORDS_AT_ONCE, COUNTED_AT_ONCE = 1 << 20, 400_000
SCORED = [
    StructField("n_tokens", LongType()),
    StructField("held", LongType()),
    StructField("held_base", DoubleType()),
    StructField("score", DoubleType()),
    StructField("rare", ArrayType(BinaryType())),
]


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, and the document's end."""
    return [*text.lower().split(), END]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word stands in all texts: ``word, count``. Null texts are empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    texts = docs.select(text_or_empty(text_col).cast("binary"))
    parts = texts.mapInArrow(count, "word binary, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": pa.array(counts, pa.binary()), "count": pa.array(counts.values(), pa.int64())}
    )


@dataclass
class Vocabulary:
    """The most frequent words, their classes, and what is known of all others together.

    Words seen once stand for those never seen, so they are never held one by one.
    """

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int

    def __post_init__(self) -> None:
        self.outputs = min(OUTPUT_WORDS, len(self.words))
        own, other = self.counts[: self.outputs], self.counts[self.outputs :]
        self.classes = np.concatenate(
            [_equal_parts(own, OUTPUT_CLASSES), OUTPUT_CLASSES + _equal_parts(other, OTHER_CLASSES)]
        )
        self.rare_class = OUTPUT_CLASSES + OTHER_CLASSES
        self.classes = np.append(self.classes, self.rare_class).astype(np.int32)
        self.rare_total = self.total - int(self.counts.sum())
        self.rare_scale = self.rare_total + 0.5 * (self.distinct - len(self.words) + 1)
        mass = np.bincount(self.classes, np.append(self.counts, self.rare_scale), self.rare_class + 1)
        #: Classes without words keep next to no probability.
        self.class_share = np.log(np.maximum(mass / mass.sum(), 1e-13))
        #: Log-probability within its class of each held word; rare words are added up elsewhere.
        self.within = np.append(np.log(self.counts / mass[self.classes[:-1]]), 0.0)
        self.bounds = np.searchsorted(self.classes[: self.outputs], np.arange(OUTPUT_CLASSES + 1))
        self.inputs = np.arange(len(self.words) + 1)
        self.inputs[self.outputs :] = self.outputs + self.classes[self.outputs :] - OUTPUT_CLASSES


def _equal_parts(counts: np.ndarray, parts: int) -> np.ndarray:
    """Parts of about the same sum, for counts in falling order."""
    ends = np.cumsum(counts)
    return ((ends - counts / 2) * parts / max(ends[-1] if len(ends) else 1, 1)).astype(np.int64)


class RecurrentModel:
    """A gated recurrent network; its arrays are learned by truncated backpropagation."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 1):
        self.vocabulary = v = vocabulary
        rng = np.random.default_rng(seed)
        random = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.inputs = random(v.outputs + OTHER_CLASSES + 1, 3 * HIDDEN)
        self.recurrent = random(HIDDEN, 3 * HIDDEN)
        self.class_weights = random(HIDDEN, v.rare_class + 1)
        self.class_bias = v.class_share.astype(np.float32)
        self.word_weights = random(v.outputs, HIDDEN) * 0.1
        self.word_bias = v.within[: v.outputs].astype(np.float32)
        #: Squared gradients so far, which shrink each weight's steps.
        self.squares = {name: np.full_like(getattr(self, name), 1e-4) for name in LEARNED}

    def learned(self) -> np.ndarray:
        """All weights and squared gradients in one row."""
        arrays = [getattr(self, name) for name in LEARNED] + [self.squares[name] for name in LEARNED]
        return np.concatenate([array.ravel() for array in arrays])

    def with_learned(self, values: np.ndarray) -> RecurrentModel:
        """A model of the same words with what :meth:`learned` gave; it shares no weights with this one."""
        model = copy.copy(self)
        shapes = [getattr(self, name).shape for name in LEARNED] * 2
        ends = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])
        arrays = [part.reshape(shape).copy() for part, shape in zip(np.split(values, ends[:-1]), shapes)]
        model.__dict__.update(zip(LEARNED, arrays))
        model.squares = dict(zip(LEARNED, arrays[len(LEARNED) :]))
        return model

    def step(self, state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that led to it."""
        given, carried = self.inputs[inputs], state @ self.recurrent
        gates = 0.5 * np.tanh(0.5 * (given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])) + 0.5
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN :]

    def fit(self, texts: list[np.ndarray], passes: int = PASSES) -> None:
        """Learn from texts given as word numbers, laid end to end in parallel lanes.

        What doesn't fill all lanes evenly follows in a lane of its own.
        """
        stream = np.concatenate([np.array([self._end()]), *texts])
        even = (len(stream) - 1) // LANES * LANES
        for _ in range(passes):
            for lanes, first, last in ((LANES, 0, even), (1, even, len(stream) - 1)):
                ins = stream[first:last].reshape(lanes, -1).T
                outs = stream[first + 1 : last + 1].reshape(lanes, -1).T
                state = np.zeros((lanes, HIDDEN), np.float32)
                for start in range(0, len(ins), WINDOW):
                    window = slice(start, start + WINDOW)
                    state = self._learn(state, self.vocabulary.inputs[ins[window]], outs[window])

    def _end(self) -> int:
        words = self.vocabulary.words
        return words.index(END) if END in words else len(words)

    def _learn(self, first: np.ndarray, ins: np.ndarray, outs: np.ndarray) -> np.ndarray:
        """Take a step against the gradients of one window; returns the state that it ends in."""
        last, changes = self.gradients(first, ins, outs)
        for name, rows, gradient in changes:
            array, total = getattr(self, name), self.squares[name]
            gradient = np.clip(gradient / LANES, -1, 1)
            total[rows] += gradient**2
            array[rows] -= LEARNING_RATE * gradient / np.sqrt(total[rows])
        return last

    def gradients(
        self, first: np.ndarray, ins: np.ndarray, outs: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[str, np.ndarray | slice, np.ndarray]]]:
        """The last state, and how the negative log-likelihood of ``outs`` changes with each weight.

        ``ins`` and ``outs`` have a row for each step and a column for each lane. Gradients come with the
        name of their weights and the rows that they are for.
        """
        states, gates = [first], []
        for now in ins:
            state, *rest = self.step(states[-1], now)
            states.append(state)
            gates.append(rest)
        hidden, before = np.stack(states[1:]), np.stack(states[:-1])
        keep, reset, new, carried = map(np.stack, zip(*gates))
        changes, back = self._output_gradients(hidden.reshape(-1, HIDDEN), outs.ravel())
        back = back.reshape(hidden.shape)
        # What an error in the state means for each gate; only the error itself has to go step by step.
        to_new = (1 - keep) * (1 - new * new)
        to_reset = to_new * carried * reset * (1 - reset)
        slopes = np.stack([(before - new) * keep * (1 - keep), to_reset, to_new * reset], axis=2)
        through, later, to_earlier = np.empty_like(slopes), np.zeros_like(first), self.recurrent.T.copy()
        for t in range(len(ins) - 1, -1, -1):
            error = back[t]
            error += later
            np.multiply(error[:, None], slopes[t], out=through[t])
            later = error * keep[t] + through[t].reshape(len(first), -1) @ to_earlier
        recurrent = before.reshape(-1, HIDDEN).T @ through.reshape(-1, 3 * HIDDEN)
        through[:, :, 2] = back * to_new
        order = np.argsort(ins, axis=None, kind="stable")
        used, starts = np.unique(ins.ravel()[order], return_index=True)
        inputs = np.add.reduceat(through.reshape(-1, 3 * HIDDEN)[order], starts)
        return states[-1], [*changes, ("recurrent", slice(None), recurrent), ("inputs", used, inputs)]

    def _output_gradients(self, hidden: np.ndarray, words: np.ndarray) -> tuple[list, np.ndarray]:
        """Gradients of the output weights and of the states; words are taken class by class."""
        order, parts = self._by_class(self.vocabulary.classes[words])
        hidden, words = hidden[order], words[order]
        classes, columns = self.vocabulary.classes[words], np.arange(len(words))
        odds = _softmax(self.class_weights.T @ hidden.T + self.class_bias[:, None])
        odds[classes, columns] -= 1
        changes = [("class_weights", slice(None), (odds @ hidden).T), ("class_bias", slice(None), odds.sum(axis=1))]
        back = odds.T @ self.class_weights.T
        to_weights, to_bias = np.zeros_like(self.word_weights), np.zeros_like(self.word_bias)
        for at, rows in parts:
            weights, states = self.word_weights[rows], hidden[at]
            odds = _softmax(weights @ states.T + self.word_bias[rows, None])
            odds[words[at] - rows.start, columns[: len(states)]] -= 1
            np.matmul(odds, states, out=to_weights[rows])
            odds.sum(axis=1, out=to_bias[rows])
            back[at] += odds.T @ weights
        unsorted = np.empty_like(back)
        unsorted[order] = back
        return [*changes, ("word_weights", slice(None), to_weights), ("word_bias", slice(None), to_bias)], unsorted

    def _by_class(self, classes: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
        """An order by class, and for each class whose words the network tells apart its places there and its words."""
        order = np.argsort(classes.astype(np.int16), kind="stable")
        ends = np.searchsorted(classes[order], np.arange(OUTPUT_CLASSES + 1)).tolist()
        bounds = self.vocabulary.bounds.tolist()
        parts = [(slice(*ends[k : k + 2]), slice(*bounds[k : k + 2])) for k in range(OUTPUT_CLASSES)]
        return order, [(at, rows) for at, rows in parts if at.start < at.stop and rows.stop - rows.start > 1]

    def log_likelihoods(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each text, without rare words' shares of their class.

        Texts follow one another in ``words``. All go through the network side by side; the state
        passes from one window to the next until a text ends.
        """
        order = np.argsort(-lengths, kind="stable")
        starts, sorted_lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        sums = np.zeros(len(lengths))
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        last = np.full(len(lengths), self.vocabulary.inputs[self._end()])
        for first in range(0, int(lengths.max(initial=0)), WINDOW):
            hidden, targets, owners = [], [], []
            for t in range(first, first + WINDOW):
                active = int(np.searchsorted(-sorted_lengths, -t, side="left"))
                if not active:
                    break
                state = self.step(state[:active], last[:active])[0]
                now = words[starts[:active] + t]
                last = self.vocabulary.inputs[now]
                hidden.append(state)
                targets.append(now)
                owners.append(np.arange(active))
            found = self._log_probabilities(np.concatenate(hidden), np.concatenate(targets))
            sums += np.bincount(np.concatenate(owners), found, len(sums))
        result = np.empty_like(sums)
        result[order] = sums
        return result

    def _log_probabilities(self, hidden: np.ndarray, words: np.ndarray) -> np.ndarray:
        v = self.vocabulary
        order, parts = self._by_class(v.classes[words])
        hidden, words = hidden[order], words[order]
        columns = np.arange(len(words))
        scores = self.class_weights.T @ hidden.T + self.class_bias[:, None]
        found = scores[v.classes[words], columns] - _log_sum(scores)
        found += np.where(words >= v.outputs, v.within[words], 0)
        for at, rows in parts:
            scores = self.word_weights[rows] @ hidden[at].T + self.word_bias[rows, None]
            found[at] += scores[words[at] - rows.start, columns[: at.stop - at.start]] - _log_sum(scores)
        unsorted = np.empty_like(found)
        unsorted[order] = found
        return unsorted


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Each column's probabilities, in the place of its scores."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _log_sum(scores: np.ndarray) -> np.ndarray:
    most = scores.max(axis=0)
    return np.log(np.exp(scores - most).sum(axis=0)) + most


def trained_model(docs: DataFrame, counts: DataFrame, text_col: str = "text") -> RecurrentModel:
    """A model of the texts in ``docs``, whose :func:`word_counts` are ``counts``.

    Both the counts and the network's weights come from all words of all texts.
    """
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("count") >= _least_count(counts)).collect()
    frequent.sort(key=lambda row: (-row["count"], row.word))
    words = [bytes(row.word) for row in frequent]
    vocabulary = Vocabulary(words, np.array([row["count"] for row in frequent], np.float64), *size)
    model = RecurrentModel(vocabulary)
    texts = staged(_numbered(docs, words, text_col), "numbered-texts").coalesce(vocabulary.total // TASK_WORDS + 1)
    for _ in range(PASSES):
        model = _after_pass(model, texts)
    return model


def _numbered(docs: DataFrame, words: list[bytes], text_col: str) -> DataFrame:
    """Each text as the numbers of its words, 32 bits each, so that every pass can start from them."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = dict(zip(shared.value, range(len(shared.value))))
        for batch in batches:
            for _, group in _groups(batch.column(0)):
                found = [np.array([numbers.get(w, len(numbers)) for w in text], np.int32).tobytes() for text in group]
                yield pa.record_batch({"numbers": pa.array(found, pa.binary())})

    return docs.select(text_or_empty(text_col).cast("binary")).mapInArrow(number, "numbers binary")


def _after_pass(model: RecurrentModel, texts: DataFrame) -> RecurrentModel:
    """The average of what tasks learn from their texts, weighted by their numbers of words."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.with_learned(shared.value.learned())
        size, held, waiting = 0, [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(np.frombuffer(text.as_py(), np.int32))
                waiting += len(held[-1])
                if waiting > WORDS_AT_ONCE:
                    model.fit(held, passes=1)
                    size, held, waiting = size + waiting, [], 0
        if held:
            model.fit(held, passes=1)
            size += waiting
        if size:
            parts = [part.tobytes() for part in np.array_split(model.learned(), WEIGHT_PARTS)]
            yield pa.record_batch(
                {
                    "part": pa.array(range(WEIGHT_PARTS), pa.int32()),
                    "size": pa.array([size] * WEIGHT_PARTS, pa.int64()),
                    "weights": pa.array(parts, pa.binary()),
                }
            )

    def average(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_numpy()
        total = sum(n * np.frombuffer(w.as_py(), np.float32) for n, w in zip(sizes / sizes.sum(), rows["weights"]))
        weights = pa.array([total.astype(np.float32).tobytes()], pa.binary())
        return pa.table({"part": rows["part"].slice(0, 1), "weights": weights})

    learned = texts.mapInArrow(learn, "part int, size long, weights binary")
    parts = learned.groupBy("part").applyInArrow(average, "part int, weights binary").collect()
    if not parts:
        return model
    return model.with_learned(np.frombuffer(b"".join(row.weights for row in sorted(parts)), np.float32))


def _least_count(counts: DataFrame) -> int:
    """The count from which on words are held one by one: two, or what leaves few enough."""
    held, least = 0, None
    sizes = counts.where("count > 1").groupBy("count").agg(F.count("*").alias("words"))
    for row in sizes.orderBy(F.desc("count")).toLocalIterator():
        held += row.words
        if held > HELD_WORDS:
            break
        least = row["count"]
    return least or 1 << 62


def scored_documents(
    docs: DataFrame, counts: DataFrame, model: RecurrentModel, text_col: str = "text"
) -> DataFrame:
    """``docs`` without its text, with a column ``likelihood``; every whole text is scored.

    Its fields: ``n_tokens`` (words and the end), ``n_known`` (those in ``counts``), ``train_tokens``
    (all words counted), ``base_score`` (log10 probability under smoothed counts alone) and ``score``
    (under the model). A null text is an empty one, of which only the end is scored.
    """
    v = model.vocabulary
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers = dict(zip(model.vocabulary.words, range(len(model.vocabulary.words))))
        for batch in batches:
            for start, texts in _groups(batch.column(1)):
                docs = batch.column(0).slice(start, len(texts))
                yield _scored(model, numbers, docs, texts)

    others = [name for name in docs.columns if name != text_col]
    rows = docs.select(
        F.struct(F.lit(1).alias("one"), *others).alias("doc"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )
    schema = StructType([rows.schema["doc"], *SCORED])
    parts = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    parts = staged(parts, "scored-texts")
    # Words that tasks don't hold find their counts here; each is too rare to crowd a task.
    rare = (
        parts.select("row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_log"),
            F.count("count").alias("rare_known"),
        )
    )
    rare_log, n_rare = F.coalesce("rare_log", F.lit(0.0)), F.col("n_tokens") - F.col("held")
    smoothed = float(np.log10(v.total + 0.5 * (v.distinct + 1)))
    likelihood = F.struct(
        "n_tokens",
        (F.col("held") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.total).cast("long").alias("train_tokens"),
        (F.col("held_base") + rare_log - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("score") + rare_log - n_rare * float(np.log10(v.rare_scale))).alias("score"),
    )
    return (
        parts.drop("rare")
        .join(rare, "row", "left")
        .select(
            *(f"doc.`{name}`" for name in others if name != "likelihood"),
            likelihood.alias("likelihood"),
        )
    )


def _groups(column: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of neighbouring texts, with the first one's place."""
    start, texts, size = 0, [], 0
    for at, text in enumerate(column, 1):
        texts.append(words_of(text.as_py()))
        size += len(texts[-1])
        if size > WORDS_AT_ONCE or at == len(column):
            yield start, texts
            start, texts, size = at, [], 0


def _scored(
    model: RecurrentModel, numbers: dict[bytes, int], docs: pa.Array, texts: list[list[bytes]]
) -> pa.RecordBatch:
    unknown = len(numbers)
    lengths = np.array([len(text) for text in texts])
    every = (numbers.get(word, unknown) for text in texts for word in text)
    words = np.fromiter(every, np.int64, lengths.sum())
    starts = np.cumsum(lengths) - lengths
    logs = np.append(np.log10(model.vocabulary.counts + 0.5), 0.0)
    places = np.flatnonzero(words == unknown)
    owners = np.searchsorted(starts, places, side="right") - 1
    rare: list[list[bytes]] = [[] for _ in texts]
    for owner, place in zip(owners.tolist(), (places - starts[owners]).tolist()):
        rare[owner].append(texts[owner][place])
    return pa.record_batch(
        {
            "doc": docs,
            "n_tokens": pa.array(lengths, pa.int64()),
            "held": pa.array(lengths - np.bincount(owners, minlength=len(texts)), pa.int64()),
            "held_base": pa.array(np.add.reduceat(logs[words], starts)),
            "score": pa.array(model.log_likelihoods(words, lengths) / np.log(10)),
            "rare": pa.array(rare, pa.list_(pa.binary())),
        }
    )
