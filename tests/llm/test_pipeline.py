"""Tests for each stage of the corpus pipeline. The toxic term and the email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    with_conflicting_columns,
    words_of,
    write_tables,
)
from tests.support import collect_sorted_rows
from wordtide.sources.scratch import materialize
from wordtide.sources.tables import read_table

CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(40, doc_id)} zworkhead {generate_text(40, -doc_id)}"
    for doc_id in range(200, 250)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].upper() + " more"}
EDGE_CASE_DOCS = {
    400: None,
    401: "",
    402: "write to jo@mail.example.org soon",
    403: generate_text(30_000, 403),
    None: "without an id",
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """The pipeline input and each stage's output, keyed by stage name."""
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | EDGE_CASE_DOCS
    sources = ["a", "b", "b", None]
    docs = [
        (doc_id, text, None, sources[i % 4], len(text or ""))
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 10
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"),
        "score",
        "document",
        "spans",
        "copies",
        "epoch",
        "size",
    )
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return outputs


def collect_texts_by_id(docs):
    return dict(collect_sorted_rows(docs.select("doc_id", "text")))


def test_stages_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert {row[5:] for row in collect_sorted_rows(outputs[name])} == {
            ("clash",) * 7
        }


def test_drops_toxic_documents_then_duplicates(outputs):
    assert (
        collect_texts_by_id(outputs["toxicity"])
        == CLEAN_DOCS | DUPLICATE_DOCS | EDGE_CASE_DOCS
    )
    assert (
        collect_texts_by_id(outputs["ngram_jaccard_join"])
        == CLEAN_DOCS | EDGE_CASE_DOCS
    )


def test_masks_only_pii(outputs):
    assert collect_texts_by_id(outputs["pii"]) == CLEAN_DOCS | EDGE_CASE_DOCS | {
        402: "write to [EMAIL] soon"
    }
    assert all(
        len(text or "") == n_chars
        for text, n_chars in collect_sorted_rows(
            outputs["pii"].select("text", "n_chars")
        )
    )


def test_mixture_has_at_most_two_copies_per_document_and_is_fully_packed(outputs):
    mixed = collect_sorted_rows(outputs["mixing"].select("doc_id", "text"))
    copies = Counter(doc_id for doc_id, _ in mixed)
    n_words = sum(len(words_of(text)) for _, text in mixed)
    assert max(copies.values()) == 2
    assert n_words == pytest.approx(
        1.5
        * sum(len(words_of(text)) for text in (CLEAN_DOCS | EDGE_CASE_DOCS).values()),
        abs=15_100,
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                outputs["packing"].filter("start = 0").select("doc_id")
            )
        )
        == copies
    )


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, documents=[], labels=[]))
        )
        == []
    )
