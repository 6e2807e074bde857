"""Document likelihoods: counts by brute force, gradients by differences, scores on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from refinery.llm import language_model
from refinery.llm.language_model import (
    END,
    RecurrentModel,
    Vocabulary,
    scored_documents,
    trained_model,
    word_counts,
    words_of,
)


def scored(training, docs):
    counts = word_counts(training).cache()
    return scored_documents(docs, counts, trained_model(training, counts)).select("doc_id", "likelihood.*")


def check_base(found, training, rows):
    counts = Counter(w for _, text in training for w in words_of((text or "").encode()))
    total = sum(counts.values())
    expected = []
    for doc_id, text in rows:
        words = words_of((text or "").encode())
        odds = [(counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)) for w in words]
        expected.append((doc_id, len(words), sum(w in counts for w in words), total, np.log10(odds).sum()))
    found = sorted(((r[0], *r[1:5]) for r in found), key=str)
    for a, b in zip(found, sorted(expected, key=str), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=1e-6)


def test_held_out_documents_score_above_their_words_alone(documents):
    training, held_out = documents.where("doc_id % 5 != 1"), documents.where("doc_id % 5 = 1")
    found = scored(training, documents).collect()
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    check_base(found, [r for r in rows if r[0] % 5 != 1], rows)
    new = [r for r in found if r.doc_id % 5 == 1]
    assert len(new) == held_out.count()
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_odd_rows(made_documents, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 3)
    rows = [(1, None), (2, ""), (3, "A a\tÄ ä b"), (3, "a b"), (None, "b c"), (4, "a b c " * 40_000)]
    docs = made_documents(rows, extra=True)
    check_base(scored(docs, docs).collect(), rows, rows)
    check_base(scored(made_documents([]), docs).collect(), [], rows)
    assert scored(docs, made_documents([])).count() == 0


def test_all_parts_of_all_texts_teach_the_network(made_documents, monkeypatch):
    monkeypatch.setattr(language_model, "TASK_WORDS", 100_000)
    late = "same " * 3000 + "left right up down " * 1000
    training = made_documents([(i, late) for i in range(60)]).repartition(4)
    found = scored(training, made_documents([(1, "left right up down " * 50)])).first()
    assert found.score > found.base_score / 4


def small_model():
    words = [b"w%d" % i for i in range(60)] + [END]
    return RecurrentModel(Vocabulary(words, np.arange(90.0, 29.0, -1), 4000, 100))


def test_probabilities_of_all_next_words_add_up_to_one():
    model, v = small_model(), small_model().vocabulary
    every = np.arange(len(v.words) + 1)
    after = np.column_stack([np.full(len(every), 7), every]).ravel()
    first = model.log_likelihoods(np.array([7]), np.array([1]))
    found = model.log_likelihoods(after, np.full(len(every), 2)) - first
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_texts_scored_together_score_as_alone():
    model, rng = small_model(), np.random.default_rng(0)
    texts = [rng.integers(0, 61, n) for n in (1, 250, 19, 20, 21)]
    together = model.log_likelihoods(np.concatenate(texts), np.array([len(t) for t in texts]))
    alone = [model.log_likelihoods(t, np.array([len(t)]))[0] for t in texts]
    assert together == pytest.approx(alone, rel=1e-4)


def test_gradients_match_differences():
    model, rng = small_model(), np.random.default_rng(1)
    for name in language_model.LEARNED:
        setattr(model, name, getattr(model, name).astype(np.float64))
    words = rng.integers(0, 61, (7, 3))
    ins, outs = model.vocabulary.inputs[words[:-1]], words[1:]
    first = rng.standard_normal((3, language_model.HIDDEN)) / 4

    def loss():
        states = [first]
        for now in ins:
            states.append(model.step(states[-1], now)[0])
        return -model._log_probabilities(np.concatenate(states[1:]), outs.ravel()).sum()

    _, changes = model.gradients(first, ins, outs)
    assert {name for name, _, _ in changes} == set(language_model.LEARNED)
    for name, rows, gradient in changes:
        weights, full = getattr(model, name), np.zeros_like(getattr(model, name))
        full[rows] = gradient
        for place in rng.choice(weights.size, 25):
            before = weights.flat[place]
            sides = []
            for change in (1e-5, -1e-5):
                weights.flat[place] = before + change
                sides.append(loss())
            weights.flat[place] = before
            assert full.flat[place] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6)


def test_training_finds_what_follows_what():
    model = small_model()
    text = np.tile([3, 5, 40, 20], 8000)
    before = model.log_likelihoods(text[:400], np.array([400]))[0]
    model.fit([text])
    assert model.log_likelihoods(text[:400], np.array([400]))[0] > before / 10
