"""Every stage of the corpus pipeline, on rows made up for the test."""

import pytest

import corpus_pipeline
from refinery.llm.staging import staged

WORDS = {
    "en": "the cat and this house with water over there when people think about their old garden again".split(),
    "de": "der hund und das haus mit wasser über dort wenn leute an ihren alten garten wieder denken".split(),
}


def sentence(language, seed, length=40):
    words = WORDS[language]
    return " ".join(words[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(words)] + str(seed) * (i % 9 == 0) for i in range(length)) + "."


@pytest.fixture(scope="module")
def documents(made_documents):
    rows = [(i, sentence(("en", "de")[i % 2], i), f"src{i % 3}", ("en", "de")[i % 2]) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "123 !!"), (103, rows[0][1]), (103, rows[0][1]), (104, rows[3][1].replace(" ", "  "), None, "de")]
    return staged(made_documents(rows + odd), "pipeline-test")


def ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_the_language_stage_drops_texts_without_a_language(spark, documents):
    assert ids(corpus_pipeline.keep_known_languages(spark, documents, "")) == [*range(60), 103, 103, 104]


def test_the_exact_stage_keeps_one_row_of_equal_texts(spark, documents):
    assert ids(corpus_pipeline.drop_exact_copies(spark, documents, "")) == [*range(60), 100, 102]


def test_the_near_stage_keeps_one_row_of_each_group(spark, documents):
    from refinery.llm.near_duplicates import near_duplicates

    groups = {row.component_id for row in near_duplicates(documents).collect()}
    assert ids(corpus_pipeline.drop_near_copies(spark, documents, "")) == sorted(groups)
    assert {100, 103, 104}.isdisjoint(groups - {100})


def test_mixing_repeats_or_leaves_out_whole_documents(spark, documents):
    mixed = corpus_pipeline.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns
    taken = ids(mixed)
    assert set(taken) <= set(ids(documents)) and max(taken.count(i) for i in range(60)) <= 2


def test_all_stages_run_on_each_other_and_on_an_empty_table(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} <= set(range(60)) and packed
    assert all(row.length * 4 == len(row.ids) for row in packed)
    documents.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
