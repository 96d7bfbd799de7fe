"""Every stage of the corpus pipeline on documents made up for the tests."""

import json
import os
import random
import string

import pytest

import corpus_pipeline
from rivulet.llm.packing import byte_bpe

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n))


def rows(df):
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in df.collect())


def table(spark, *docs):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in docs], SCHEMA)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_language_stage_keeps_all_documents_without_labels(spark, folder):
    docs = table(spark, (1, "some words", None), (2, None, None), (3, "12", None))
    assert stage("language")(spark, docs, folder).count() == 3
    labelled = docs.union(table(spark, *[(10 + i, prose(i), "en") for i in range(5)], (20, None, "en")))
    assert {r.doc_id for r in stage("language")(spark, labelled, folder).collect()} == {1, 10, 11, 12, 13, 14}


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    docs = table(spark, (1, a, "x"), (1, a, "x"), (2, a + " more", "x"), (3, b, "x"), (3, c, "x"), (None, b + " more", "x"),
                 (None, None, "x"), (5, "", "x"), (6, "", "x"))
    kept = stage("near_duplicates")(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [t for _, _, t in rows(kept)]
    assert [sum((t or "").startswith(x) for t in texts) for x in (a, b, c)] == [1, 1, 1]
    assert texts.count("") == 2 and texts.count(None) == 1 and len(texts) == 6


def test_contaminated_rows_go_and_others_of_the_same_id_stay(spark, folder):
    passage = " ".join(f"item{i}" for i in range(20))
    docs = table(spark, (1, passage, None), (1, "clean", None), (None, "see " + passage, None), (2, None, None))
    assert rows(stage("benchmark")(spark, docs, folder)) == rows(docs.where("text is null or text = 'clean'"))


def test_secrets_are_masked_in_place(spark, folder):
    # A credential made up for the test.
    docs = table(spark, (1, "token = abcdefghijkl0 end", None), (1, None, None))
    found = {r.text: r.n_chars for r in stage("secrets")(spark, docs, folder).collect()}
    assert found == {"[SECRET] end": 12, None: None}


def test_packed_ids_give_the_texts_back(spark, folder):
    texts = [None, "", "one text", "one text", prose(4, 3000)]
    docs = table(spark, *[(i, t, None) for i, t in enumerate(texts)])
    packed = stage("packing")(spark, docs, folder).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = byte_bpe(json.load(file))
    for i, text in enumerate(texts):
        ids = [x for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece) for x in r.ids]
        assert ids[-1] == 0 and encoder.decode(ids[:-1]) == (text or "")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, name):
    assert stage(name)(spark, table(spark, (1, "x", "en")).limit(0), folder).count() == 0
