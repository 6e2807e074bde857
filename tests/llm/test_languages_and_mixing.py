"""Language identification by held-out accuracy, and source mixing against its targets."""

import itertools

import numpy as np
import pytest

from refinery.llm.languages import LanguageField, trained_field, with_language
from refinery.llm.mixing import mixed_documents, planned_mixture

# Made up for the test: short sentences in two languages, with some odd texts between them.
ENGLISH = "the house of the king is on the hill and they were there with this thing "
GERMAN = "das haus und der könig ist auf dem berg nicht weit von hier die straße "


def test_held_out_documents_get_their_language(documents):
    held_out = documents.where("crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2")
    field = trained_field(documents.subtract(held_out))
    found = with_language(held_out, field).select("lang", "language.*").collect()
    assert np.mean([r.lang == r.language for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_words_of_a_mixed_text_get_their_own_language():
    field = LanguageField.trained(
        [(ENGLISH * 20).encode(), (GERMAN * 20).encode()] * 5, ["en", "de"] * 5
    )
    words = (ENGLISH * 2 + GERMAN * 2 + ENGLISH).encode().split()
    marginals = field.marginals(field.emissions(words), np.array([len(words)]))
    english, german = len(ENGLISH.split()), len(GERMAN.split())
    truth = [1] * 2 * english + [0] * 2 * german + [1] * english
    assert np.mean(marginals.argmax(axis=1) == truth) > 0.9
    assert np.allclose(marginals.sum(axis=1), 1, atol=1e-4)
    # Texts scored together get what each gets alone.
    together = np.concatenate([field.emissions(words[:9]), field.emissions(words)])
    both = field.marginals(together, np.array([9, len(words)]))
    assert np.allclose(both[9:], marginals, atol=1e-4)


def test_languages_of_odd_rows(made_documents):
    rows = [(i, (ENGLISH, GERMAN)[i % 2] * 9, None, ("en", "de")[i % 2]) for i in range(40)]
    odd = [(90, None), (91, ""), (92, " 12 !? "), (93, ENGLISH * 9000), (None, GERMAN), (90, "the")]
    docs = made_documents(rows + odd, extra=True)
    found = with_language(docs, trained_field(docs)).select("doc_id", "text", "language.*").collect()
    assert len(found) == len(rows) + len(odd)
    for row in found:
        expected = "und" if not any(map(str.isalpha, row.text or "")) else "en" if "the" in row.text else "de"
        assert row.language == expected
    unlabelled = made_documents(odd)
    alone = with_language(unlabelled, trained_field(unlabelled)).select("language.language").collect()
    assert {r[0] for r in alone} == {"und"}


def test_languages_without_spaces_and_in_short_texts(made_documents):
    # Made up for the test. Long texts begin alike, so only what follows tells their language.
    phrases = {
        "zh": ["今天天气很好", "我们一起去公园", "他在学校学习中文", "这是我的新房子", "请给我一杯水"],
        "ja": ["今日は天気がいい", "公園を散歩しました", "彼は学校で勉強する", "これは私の家です", "水をください"],
        "th": ["วันนี้อากาศดีมาก", "เราไปสวนสาธารณะ", "เขาเรียนที่โรงเรียน", "นี่คือบ้านของฉัน", "ขอน้ำหนึ่งแก้ว"],
    }
    rows = [(i, ENGLISH * 9, None, "en") for i in range(20)]
    rows += [(100, "tere hommikust kõigile", None, "et"), (101, "", None, "xx")]
    for lang, parts in phrases.items():
        rows += [(200, "2024" * 9 + "".join(parts[i:] + parts[:i]), None, lang) for i in range(5)]
    field = trained_field(made_documents(rows))
    assert field.labels == ["en", "et", "ja", "th", "zh"]
    new = [(lang, "2024" * 9 + "".join(parts[::-1]) * 3) for lang, parts in phrases.items()]
    new += [("et", "tere kõigile"), ("en", ENGLISH)]
    docs = made_documents([(i, text, None, lang) for i, (lang, text) in enumerate(new)])
    found = with_language(docs, field).select("lang", "language.language").collect()
    assert [r.language for r in found] == [r.lang for r in found]


def filled(sizes, weights, share):
    """Targets by sharing what is over again and again."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), weights * len(sizes)))
    targets, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not over:
            return targets | {s: weights[s] * level for s in free}
        targets |= {s: 2.0 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    return targets


def check_mixture(docs, slack):
    rows = planned_mixture(docs, shard_levels=3).select("doc_id", "source", "mixture.*").collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
        assert len(r.shards) <= 2
    targets = filled(sizes, [3, 1, 2], 1.5)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert -slack * r.target - 40 <= taken[r.source] - r.target <= 1e-6 * r.target
    return rows


def test_sources_reach_their_targets(documents):
    rows = check_mixture(documents, 0.25)
    assert rows == planned_mixture(documents, shard_levels=3).select("doc_id", "source", "mixture.*").collect()


def test_shards_get_even_shares_of_a_large_source(made_documents):
    docs = made_documents([(i, "a b c", f"s{min(i % 9, 3)}") for i in range(3000)])
    rows = check_mixture(docs, 0.02)
    for source in ("s2", "s3"):
        shards = np.bincount([s for r in rows if r.source == source for s in r.shards], minlength=8)
        assert shards.min() > 0.6 * shards.mean()


def test_mixing_odd_rows(made_documents):
    texts = [None, "", "one", "one two", "w " * 50_000]
    docs = made_documents([(i % 40, texts[i % 5], (None, "a", "é", "")[i % 4]) for i in range(80)], extra=True)
    check_mixture(docs, 1)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.unionByName(docs)).count() == 0
    assert mixed_documents(made_documents([])).count() == 0
    assert mixed_documents(made_documents([(1, None), (2, "")])).count() == 0


def test_word_probabilities_equal_a_sum_over_all_labellings():
    random = np.random.default_rng(4)
    field = LanguageField(["a", "b", "c"], np.empty(0, np.uint64))
    field.transitions = random.normal(size=(3, 3)).astype(np.float32)
    lengths = np.array([4, 1, 5])
    emissions = random.uniform(0.1, 1, (lengths.sum(), 3)).astype(np.float32)
    found, start = field.marginals(emissions, lengths), 0
    for length in lengths:
        expected = np.zeros((length, 3))
        for labels in itertools.product(range(3), repeat=int(length)):
            weight = np.prod([emissions[start + t, label] for t, label in enumerate(labels)])
            weight *= np.exp(sum(field.transitions[a, b] for a, b in zip(labels, labels[1:])))
            expected[range(length), labels] += weight
        expected /= expected.sum(axis=1, keepdims=True)
        assert found[start : start + length] == pytest.approx(expected, abs=1e-5)
        start += length
