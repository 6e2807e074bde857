"""Token ids, packing and the id files against the tokenizers library and exact round trips."""


import numpy as np
import pytest
from tokenizers import Tokenizer

from refinery.llm.id_coder import ChecksumError, decode_blocks, encode_blocks
from refinery.llm.id_files import read_id_files, write_id_files
from refinery.llm.packing import packed_documents
from refinery.llm.token_ids import WordEncoder, tokenizer_file

# Made up to hold odd spaces, marks, scripts, controls and the tokenizers' own special strings.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\tb\n\nc \n d\r\n",
    "it's we'll 'tis don't. (yes), no!? ...",
    "İstanbul STRASSE Ångström été क़लम ＡＢＣ 中文字  x y 　",
    "text<|endoftext|>more <|startoftext|> 12,345.67 x1y2",
    "\x00\x07 � 🙂🙂 👩‍👩‍👧 z",
    "word " * 3000,
    "x" * 5000,
    "long text, with marks; " * 60_000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name, documents):
    path = tokenizer_file(name)
    whole, encoder = Tokenizer.from_file(path), WordEncoder(path)
    texts = [t or "" for t in ODD_TEXTS] + [r.text for r in documents.collect()]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(made_documents):
    rows = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "again"), (3, "again"), (None, "x")]
    path = tokenizer_file("byte_bpe_50k.json")
    found = packed_documents(made_documents(rows, extra=True).repartition(3), path).collect()
    whole = Tokenizer.from_file(path)
    expected = {i: whole.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows if i != 3}
    for doc_id, ids in expected.items():
        pieces = sorted((p for p in found if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    sequences = {}
    for p in found:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
        padding += 0 if end.bit_count() == 1 else 1024 - end
    assert padding < 0.01 * sum(p.length for p in found)


def test_packing_an_empty_table(made_documents):
    assert packed_documents(made_documents([]), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_id_files_return_every_id(spark, made_documents, tmp_path):
    rows = [(i * 7 % 12, text) for i, text in enumerate(ODD_TEXTS)] + [(5, "again"), (None, "x")]
    path, whole = tokenizer_file("word_bpe_49k.json"), Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    write_id_files(made_documents(rows, extra=True), f"{tmp_path}/ids", path)
    found = sorted(read_id_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    expected = sorted((str(i), whole.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_id_files_of_an_empty_table(spark, made_documents, tmp_path):
    write_id_files(made_documents([]), f"{tmp_path}/none", tokenizer_file("word_bpe_49k.json"))
    assert read_id_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("count", [1, 4096, 4097, 30_000])
def test_coded_blocks_round_trip(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 1 << 32, count), rng.zipf(1.4, count) % 49_408, np.zeros(count)):
        assert (decode_blocks(encode_blocks(ids), count) == ids).all()


def test_blocks_are_checked_and_stand_alone():
    ids = np.random.default_rng(0).zipf(1.4, 9000) % 49_408
    blocks = encode_blocks(ids)
    assert (decode_blocks(blocks[1:2], 4096) == ids[4096:8192]).all()
    assert sum(map(len, blocks)) < 1.5 * len(ids)
    damaged = bytearray(blocks[1])
    damaged[40] ^= 1
    with pytest.raises(ChecksumError):
        decode_blocks([blocks[0], bytes(damaged), blocks[2]], len(ids))
