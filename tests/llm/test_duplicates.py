"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import xxhash

from refinery.llm.components import connected_components
from refinery.llm.exact_duplicates import PolynomialFingerprint, exact_duplicates
from refinery.llm.near_duplicates import fingerprint_links, near_duplicates, spanning_links

ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one  two\nthree"),
    (5, "one two three"),
    (5, "one two three"),
    (6, "One two three"),
    (7, "é ü " * 9000),
    (8, "é ü\t" * 9000),
    (None, "one two three"),
]


def groups_by_text(rows):
    groups = {}
    for doc_id, text in rows:
        clean = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(clean, []).append(doc_id)
    expected = []
    for clean, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(clean.encode()).hexdigest()
        expected += [(i, first, len(ids), digest) for i in ids]
    return sorted(expected, key=str)


def check_exact(found, rows):
    found = found.collect()
    assert sorted([(r[0], r[1], r[2], r[4]) for r in found], key=str) == groups_by_text(rows)
    kept = [(r.keep_id, r.text_sha256) for r in found if r.kept]
    assert sorted(kept) == sorted({(r.keep_id, r.text_sha256) for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_duplicates_of_odd_rows(made_documents):
    check_exact(exact_duplicates(made_documents(ODD_TEXTS, extra=True)), ODD_TEXTS)


def test_texts_that_share_a_fingerprint_stay_apart(made_documents):
    rows = [(i, word) for i, word in enumerate(["ab", "cd", "ef", "ab", "gh", "cd", "ab"])]
    check_exact(exact_duplicates(made_documents(rows), primes=(1, 1)), rows)


def test_exact_duplicates_of_the_corpus(documents):
    check_exact(exact_duplicates(documents), documents.select("doc_id", "text").collect())


def test_exact_duplicates_of_an_empty_table(made_documents):
    assert exact_duplicates(made_documents([])).count() == 0


def test_fingerprints_compose():
    hasher, data = PolynomialFingerprint(), random.Random(1).randbytes(3_000_001)
    for prime_at, prime in enumerate(hasher.primes):
        total = 0
        for byte in data[:9000]:
            total = (total * hasher.base + byte) % prime
        assert hasher.of(data[:9000])[prime_at] == total
    for cut in (0, 1, 4096, 1_500_000, len(data)):
        left, right = data[:cut], data[cut:]
        whole = hasher.joined(hasher.of(left), hasher.of(right), len(right))
        assert whole == hasher.of(data)


def plain_simhash(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints, bits=3):
    """Smallest id reachable, by comparing all pairs."""
    label = list(range(len(prints)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(i) for i in range(len(prints))]


def check_near(found, rows):
    rows = sorted(rows)
    prints = [plain_simhash(text) for _, text in rows]
    expected = [
        (row[0], f"{p:016x}", rows[c][0]) for row, p, c in zip(rows, prints, components_of(prints))
    ]
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicates_of_odd_rows(made_documents):
    rows = [row for row in ODD_TEXTS if row[0] is not None]
    check_near(near_duplicates(made_documents(rows, extra=True)), rows)
    assert near_duplicates(made_documents(ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert near_duplicates(made_documents([])).count() == 0


def test_near_duplicates_of_the_corpus(documents):
    rows = [tuple(row) for row in documents.select("doc_id", "text").collect()]
    check_near(near_duplicates(documents), rows)


def test_links_connect_all_fingerprints_within_three_bits(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    while len(prints) < 900:  # chains and dense clusters
        flipped = rng.choice(prints)
        for _ in range(rng.randint(1, 4)):
            flipped ^= 1 << rng.randrange(64)
        prints.append(flipped)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = dict(map(tuple, connected_components(fingerprint_links(table)).collect()))
    unsigned = [p % (1 << 64) for p in prints]
    expected = [prints[c] for c in components_of(unsigned)]
    assert [found.get(p, p) for p in prints] == expected


def test_a_crowded_cell_yields_a_tree():
    import numpy as np

    center = 0x123456789ABCDEF
    alike = np.array([center ^ (1 << i) for i in range(60)])
    a, b = spanning_links(alike, 3)
    assert len(a) == len(set(b.tolist())) == 59


def test_long_chains_end_in_their_smallest_node(spark):
    nodes = list(range(200))
    random.Random(2).shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes, nodes[1:])] + [(500, 501), (7, 7), (900, 900)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{n: 0 for n in range(1, 200)}, 501: 500}
