"""Tests for language identification on held-out documents."""

from collections import Counter
from zlib import crc32

import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_text, write_corpus
from tests.support.compare import collect_sorted
from tests.support.tables import make_df
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.language import fit_language_model, identify_languages

GREEK_TRANSLITERATION = str.maketrans("aeioubdfgklmnprst", "αειουβδφγκλμνπρστ")


def generate_language_text(lang: str, seed: int) -> str:
    return (
        generate_text(seed)
        .lower()
        .translate(GREEK_TRANSLITERATION if lang == "el" else {})
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = {
        doc_id: "wrong" if crc32(str(doc_id).encode()) % 4 == 2 else "el"
        for doc_id in range(20)
    }
    rows = [
        (doc_id, generate_language_text("el", doc_id), lang, None, None)
        for doc_id, lang in labels.items()
    ]
    predictions_df = queries.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert set(collect_sorted(predictions_df, "lang_pred")) == {("el",)}


def test_handles_edge_case_rows_and_unknown_scripts():
    training_rows = [
        (lang, generate_language_text(lang, seed))
        for lang in ("el", "la")
        for seed in range(100, 120)
    ]
    invalid_rows = [("el", None), ("xx", "12"), (None, "abc")]
    model = fit_language_model(
        make_df(
            "lang string, text string", [*training_rows, *training_rows, *invalid_rows]
        )
    )
    assert (
        Counter(model.languages).keys() == {"el", "la"}
        and min(Counter(model.languages).values()) > 1
    )

    rows = [
        *edge_case_rows(),
        (20, "12 + 3² = _"),
        (21, generate_language_text("el", 0).upper()),
        (22, "Это совсем другой язык"),
    ]
    predictions = identify_languages(documents(rows), model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert {by_id[doc_id][1:] for doc_id in (1, 2, 3, 20)} == {("und", 0.0, True)}
    assert [
        (by_id[doc_id].lang_pred, by_id[doc_id].rejected) for doc_id in (4, 21)
    ] == [("la", False), ("el", False)]
    assert by_id[22].rejected and by_id[22].lang_pred in model.languages


def test_rejects_model_with_too_many_languages():
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(
            make_df("lang string, text string", [(str(i), "abc") for i in range(300)])
        )
