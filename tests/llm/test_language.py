"""Tests for language identification: held-out accuracy, mixed-language texts and edge cases."""

from collections import Counter

import pytest

from riskloom.llm import queries
from riskloom.llm.language import LanguageModel
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return table(
        spark, "documents", [*rows, (0, "unlabelled words", None), (0, None, "aa")]
    )


def identify(spark, model, texts):
    docs_df = table(spark, "documents", list(enumerate(texts)))
    return [
        prediction
        for _, prediction in sorted(
            docs_df.select("doc_id", model.identify()).collect()
        )
    ]


def test_held_out_accuracy(spark, typical_dir):
    true_langs = {
        doc_id: lang for doc_id, _, lang, _ in read_rows(typical_dir, "documents")
    }
    rows = queries.document_languages(spark, typical_dir).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


@pytest.mark.parametrize("max_cells", [1 << 22, 3_500])
def test_estimates_language_proportions_of_mixed_texts(spark, training, max_cells):
    model = LanguageModel.fit(training, max_cells)
    cases = [{"bb": 50}, {"aa": 70, "cc": 30}, {"aa": 20, "bb": 50, "cc": 30}]
    cases.append({"aa": 20_000, "bb": 60_000})
    texts = [
        " ".join(generate_text(99, n, lang) for lang, n in word_counts.items())
        for word_counts in cases
    ]
    assert model.log_probabilities.size <= max_cells
    for word_counts, prediction in zip(cases, identify(spark, model, texts)):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert prediction.lang == max(word_counts, key=word_counts.get)
        assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.02)


def test_ignores_single_foreign_word_and_scores_short_texts_lower(spark, training):
    texts = [f"{generate_text(98, 200)} жила", "ta"]
    noisy_pred, short_pred = identify(spark, LanguageModel.fit(training), texts)
    assert noisy_pred.mixture == short_pred.mixture == [("aa", 1.0)]
    assert noisy_pred.score > 0.99 > 0.6 > short_pred.score


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    same_text_df = table(
        spark, "documents", [(1, generate_text(1), "zz"), (2, generate_text(1), "yy")]
    )
    [tied] = identify(spark, LanguageModel.fit(same_text_df), [generate_text(2)])
    [unknown] = identify(
        spark, LanguageModel.fit(same_text_df.limit(0)), [generate_text(2)]
    )
    assert tied.lang == "yy"
    assert unknown == ("und", 0.0, [])


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, empty_corpus):
    rows = queries.document_languages(spark, odd_corpus).collect()
    expected = [
        (doc_id, "aa" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, row.lang_pred) for row in rows) == Counter(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert queries.document_languages(spark, empty_corpus).collect() == []
