"""Test the five-stage corpus pipeline end to end. The insult and email address are synthetic."""

import random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import apply_random_edits, random_text, table
from tillworks.llm.frames import checkpoint_and_cleanup
from tillworks.llm.pieces import load_vocabulary, with_decoded

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id, text, source="web"):
    return doc_id, text, "xx", source, None if text is None else len(text)


def write_corpus(spark, output_dir, documents, labels):
    table(spark, documents, CORPUS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(13)
    documents = [
        make_document(n, random_text(rng, 40) + " snarfhead" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(400)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), documents, labels)


def test_each_stage_handles_edge_cases_and_preserves_extra_columns(spark, folder):
    rng = random.Random(14)
    base_text = random_text(rng, 300)
    long_text = random_text(rng, 20_000)
    texts = [
        base_text,
        base_text,
        apply_random_edits(rng, base_text, 2),
        "you snarfhead",
        "mail jo@example.com now",
        None,
        "",
    ]
    rows = [
        *(make_document(n, text) for n, text in enumerate(texts, 1001)),
        make_document(None, long_text),
        make_document(1001, base_text),
    ]
    colliding_cols = ["toxicity", "document", "size", "seed", "node", "row"]
    docs = table(
        spark,
        [(*row, *colliding_cols) for row in rows],
        ", ".join([CORPUS_SCHEMA, *(f"{c} string" for c in colliding_cols)]),
    )

    results, input_dtypes = {}, docs.dtypes
    for name, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, folder))
        results[name] = sorted(docs.collect(), key=lambda row: row.doc_id or 0)
        assert docs.dtypes[: len(input_dtypes)] == input_dtypes and (
            name == "sentencepiece" or docs.dtypes == input_dtypes
        )
        assert all(
            row[column] == column for row in results[name] for column in colliding_cols
        )

    ids_by_stage = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in results.items()
    }
    assert ids_by_stage["toxicity"] == [None, 1001, 1001, 1002, 1003, 1005, 1006, 1007]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == [None, 1001, 1005, 1006, 1007]
    )
    assert (
        ids_by_stage["source_mix"]
        == ids_by_stage["sentencepiece"]
        == [None, 1001, 1005]
    )
    decoded_df = with_decoded(docs, load_vocabulary()).select("decoded", "n_chars")
    assert dict(decoded_df.collect()) == {
        text: len(text) for text in (base_text, long_text, "mail [EMAIL] now")
    }


def test_run_keeps_exactly_the_non_toxic_documents(spark, folder):
    assert sorted(row.doc_id for row in run(spark, folder).collect()) == [
        n for n in range(400) if n % 4
    ]


def test_run_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
