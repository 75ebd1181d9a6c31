"""Tests for the toxicity and quality classifiers: held-out accuracy, edge cases and invariants."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import documents, queries
from riskloom.llm.additive_model import AdditiveModel
from riskloom.llm.kneser_ney import CLASSES
from riskloom.llm.quality import QualityModel
from riskloom.llm.text_features import FEATURES, text_features
from riskloom.llm.toxicity import ToxicityModel, fit_class_models
from riskloom.llm.word_pairs import STEM_MASK, WORD_BITS, WORD_MASK, word_pairs
from riskloom.operators import skew
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch
from tests.llm.corpora import (
    TOXIC_WORDS,
    generate_toxic_text,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)

# Maps each query to (label column index, number of folds, held-out fold).
CLASSIFIERS = {queries.toxicity_scores: (2, 4, 2), queries.quality_scores: (1, 5, 0)}


def is_held_out(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


def make_examples_df(spark, labelled_texts):
    rows = [(doc_id, *example) for doc_id, example in enumerate(labelled_texts)]
    return create_local_dataframe(spark, rows, "doc_id long, text string, label int")


def scores(spark, model, texts):
    docs_df = table(spark, "documents", list(enumerate(texts)))
    returns_column = isinstance(model, QualityModel)
    scored_df = (
        docs_df.select("doc_id", model.score())
        if returns_column
        else model.scores(docs_df)
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_held_out_accuracy_without_label_leakage(spark, typical_dir, tmp_path, query):
    label_idx, *split = CLASSIFIERS[query]
    docs, labels = (read_rows(typical_dir, name) for name in ("documents", "labels"))
    scored = sorted(query(spark, typical_dir).collect())
    predicted = {row.doc_id: row.predicted for row in scored if row.held_out}
    confusion = Counter(
        (row[label_idx], predicted[row[0]]) for row in labels if row[0] in predicted
    )
    for label in (0, 1):
        assert confusion[label, label] >= 0.85 * (
            confusion[label, 0] + confusion[label, 1]
        )

    flipped = [
        (n, 1 - a, 1 - b) if is_held_out(n, *split) else (n, a, b) for n, a, b in labels
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in docs[::-1]], labels=flipped
    )
    assert sorted(query(spark, flipped_dir).collect()) == scored


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_scores_every_edge_case_row(spark, odd_corpus, empty_corpus, query):
    scored = query(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.predicted == int(row.score >= 0.3)
        assert row.held_out is is_held_out(row.doc_id, *CLASSIFIERS[query][1:])
    assert query(spark, empty_corpus).collect() == []


def test_join_labels_resolves_conflicts_to_positive_and_drops_invalid_labels(spark):
    docs_df = table(spark, "documents", [(n, "text") for n in (1, 2, 3, 4, None)])
    labels_df = table(
        spark, "labels", [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 7), (None, 1)]
    )
    joined_df = documents.join_labels(docs_df, labels_df, "quality").drop("text")
    assert sorted(joined_df.collect()) == [(1, 1), (2, 0)]


@pytest.fixture(scope="module")
def toxic_examples(spark):
    """Examples with toxic words, a toxic bigram of benign words, and a heavily duplicated page."""
    texts = [
        (f"{generate_text(n)} go {generate_text(-n, 9)} away", 0) for n in range(600)
    ]
    texts += [(generate_toxic_text(n), 1) for n in range(1000, 1080)]
    texts += [
        (f"{generate_text(n, 20)} go away {generate_text(-n, 20)}", 1)
        for n in range(2000, 2040)
    ]
    texts += [
        (f"{generate_text(7000)} {generate_text(n, 1)} grubnoz snarfwit", 1)
        for n in range(300)
    ]
    return make_examples_df(spark, texts)


@pytest.fixture(scope="module")
def toxicity(toxic_examples):
    return ToxicityModel.fit(toxic_examples)


def test_separates_toxic_from_benign_texts(spark, toxicity):
    toxic = [
        generate_toxic_text(5000),
        generate_toxic_text(5001).upper(),
        f"{generate_text(5002, 20)} go away {generate_text(5003, 9)}",
        f"{generate_text(5004, 20)} blorgheads",
        "grubnoz",
        generate_text(5005, 3_000) + " grubnoz, ta snarfwit ke" * 100,
    ]
    reversed_duplicate_page = " ".join(reversed(generate_text(7000).split()))
    benign = [
        f"away {generate_text(5007, 20)} go",
        reversed_duplicate_page,
        generate_text(5008, 50_000),
    ]
    benign += generate_text(5009, 20).split()
    actual = scores(spark, toxicity, [*toxic, *benign, None, "", "?!"])
    assert [score >= 0.3 for score in actual[:-3]] == [True] * len(toxic) + [
        False
    ] * len(benign)
    assert actual[-3:] == [0, 0, 0]


@pytest.mark.parametrize("edits", [0, 1])
def test_duplicate_pages_cause_no_false_negatives_or_false_positives(spark, edits):
    # All texts and toxic words are synthetic.
    passage = generate_text(7000, 30, "bb")

    def make_duplicate(seed):
        words = f"{passage} {' ta '.join(TOXIC_WORDS)} ke go away {generate_text(7001, 5)}".split()
        for position in random.Random(seed).sample(range(len(words)), edits):
            words[position] = generate_text(seed, 1)
        return " ".join(words)

    texts = [
        (f"{generate_text(n)} go {generate_text(-n, 9)} away", 0) for n in range(1200)
    ]
    texts += [(generate_toxic_text(n), 1) for n in range(2000, 2040)]
    texts += [
        (f"{generate_text(n, 20)} go away {generate_text(-n, 20)}", 1)
        for n in range(3000, 3040)
    ]
    texts += [(make_duplicate(n), 1) for n in range(len(texts) // 2)]
    model = ToxicityModel.fit(make_examples_df(spark, texts))
    toxic = [
        f"{generate_text(5000, 9)} {words} {generate_text(5001, 9)}"
        for words in (*TOXIC_WORDS, "go away")
    ]
    benign = [generate_text(5002), passage, " ".join(reversed(passage.split()))]
    actual = scores(spark, model, toxic + benign)
    assert [score >= 0.3 for score in actual] == [True] * len(toxic) + [False] * len(
        benign
    )


@pytest.mark.parametrize("lead", ["you", "you are a"])
def test_detects_toxic_only_word_in_fixed_phrase(spark, lead):
    # All texts and toxic words are synthetic.
    def add_context(seed, words):
        return f"{generate_text(seed, 15)} {words} {generate_text(-seed, 15)}"

    texts = [(add_context(n, lead), 0) for n in range(600)]
    texts += [(generate_toxic_text(n), 1) for n in range(1000, 1080)]
    texts += [(add_context(2000 + n, f"{lead} zibbernak"), 1) for n in range(40)]
    texts += [(add_context(3000 + n, "ta blorgheads"), 1) for n in range(3)]
    model = ToxicityModel.fit(make_examples_df(spark, texts))
    unseen = [
        add_context(5000, words) for words in (f"{lead} zibbernak", "blorgheads", lead)
    ]
    phrase_score, toxic_stem_score, benign_score = scores(spark, model, unseen)
    assert min(phrase_score, toxic_stem_score) >= 0.3 > benign_score


def extract_bigrams(text):
    pairs, _ = word_pairs(pa.array([text]))
    return [
        (pair >> WORD_BITS & WORD_MASK, pair & WORD_MASK) for pair in pairs.tolist()
    ]


class ReferenceKneserNeyModels:
    """Reference implementation that computes Kneser-Ney probabilities from the model tables."""

    def __init__(self, models):
        self.words = {row.key: row for row in models.words.collect()}
        self.pairs = {(row.previous, row.last): row for row in models.pairs.collect()}

    def entry(self, word):
        return (
            self.words.get(word) or self.words.get(word & STEM_MASK) or self.words[None]
        )

    def probability(self, class_name, previous, word):
        context = self.entry(previous)
        bigram = self.pairs.get((previous, word))
        mass = (bigram[class_name] if bigram else 0) + context.backoff * self.entry(
            word
        )[class_name]
        return mass / context[f"{class_name}_total"]


@pytest.fixture(scope="module")
def plain_models(spark, toxic_examples):
    with Scratch(spark, "plain-models") as scratch:
        return ReferenceKneserNeyModels(fit_class_models(toxic_examples, scratch))


@pytest.mark.parametrize("name", CLASSES)
def test_language_model_probabilities_sum_to_one(plain_models, name):
    for previous, _ in extract_bigrams("go grubnoz ta unheard"):
        probabilities = [
            plain_models.probability(name, previous, word)
            for word in plain_models.words
        ]
        assert sum(probabilities) == pytest.approx(1, abs=1e-9)


def test_terms_sum_to_log_likelihood_ratio(spark, toxicity, plain_models):
    texts = [
        generate_toxic_text(1000),
        generate_text(3),
        "go away go away",
        "blorgheads unheard",
        "go",
    ]
    docs_df = table(spark, "documents", list(enumerate(texts)))
    for text, (_, total, num_words) in zip(
        texts, sorted(toxicity.terms.totals(docs_df).collect())
    ):
        benign_log_probs, toxic_log_probs = (
            np.log(
                [
                    plain_models.probability(name, *bigram)
                    for bigram in extract_bigrams(text)
                ]
            )
            for name in CLASSES
        )
        assert num_words == len(toxic_log_probs) - 1
        assert total / len(toxic_log_probs) == pytest.approx(
            (toxic_log_probs - benign_log_probs).mean(), abs=1e-6
        )


def test_ranks_texts_by_small_word_frequency_differences(spark):
    def generate_biased_text(seed, rate):
        rng = random.Random(seed)
        return " ".join(
            "meh" if rng.random() < rate else word
            for word in generate_text(seed).split()
        )

    texts = [
        (generate_biased_text(n, 0.3 if n % 2 else 0.1), n % 2) for n in range(300)
    ]
    model = ToxicityModel.fit(make_examples_df(spark, texts))
    high_score, low_score = scores(
        spark, model, [generate_biased_text(500, 0.4), generate_biased_text(500, 0.05)]
    )
    assert high_score > 0.5 > low_score


@pytest.mark.parametrize("max_shipped, max_broadcast", [(0, 500_000), (70, 0)])
def test_model_too_large_to_broadcast_gives_same_scores(
    spark, toxic_examples, toxicity, monkeypatch, max_shipped, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(skew, "MIN_SKEWED_ROWS", 1)
    join_model = ToxicityModel.fit(toxic_examples, max_shipped=max_shipped)
    keys = join_model.terms.shipped.keys
    assert (keys != keys & STEM_MASK).sum() <= max_shipped
    assert len(keys) + join_model.terms.rest_count == len(toxicity.terms.shipped.keys)

    texts = [
        generate_text(5000),
        "go away go away blorgheads",
        *[generate_toxic_text(5000)] * 300,
    ]
    docs_df = table(
        spark,
        "documents",
        [*enumerate(texts), *(row[:2] for row in make_edge_case_documents())],
    )
    assert Counter(join_model.scores(docs_df).collect()) == Counter(
        toxicity.scores(docs_df).collect()
    )

    conflicting_df = docs_df.withColumns(
        {name: docs_df.doc_id for name in ("row", "score", "_digest", "key")}
    )
    benign_rows = Counter(
        row for row in conflicting_df.collect() if row.text not in texts[1:]
    )
    assert Counter(join_model.drop_toxic(conflicting_df, 0.3).collect()) == benign_rows


def test_calibrates_on_small_sample(spark, toxic_examples):
    model = ToxicityModel.fit(toxic_examples, calibration_rows=500)
    toxic_score, benign_score = scores(
        spark, model, [generate_toxic_text(5000), generate_text(5000)]
    )
    assert toxic_score >= 0.3 > benign_score


def test_text_features_are_independent_of_other_rows_in_batch():
    text = "Go go go go go,\nGo go go go go,\n\n#1 end."
    single, batch = (
        text_features(pa.array(texts)) for texts in ([text], ["go go", "", text, "x"])
    )
    assert (single[0] == batch[2]).all()
    assert not batch[1].any()
    features = dict(zip(FEATURES, single[0]))
    assert (features["words"], features["words_per_line"]) == (12, 4)
    assert features["commonest_word_share"] == 6 / 12
    assert features["repeated_triple_share"] == 3 / 12
    assert features["repeated_line_share"] == features["finished_line_share"] == 1 / 3
    assert features["capital_share"] == 2 / 23


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, size=(4_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model):
        return ((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]).mean()

    additive, pairwise = (
        AdditiveModel.fit(features[:3_000], labels[:3_000], 60, n) for n in (0, 1)
    )
    assert held_out_accuracy(additive) < 0.6
    assert held_out_accuracy(pairwise) > 0.95
    assert pairwise.terms[-1].features == (1, 3)


def test_quality_model_fits_on_capped_sample_and_reports_feature_importance(spark):
    texts = [
        (generate_text(n), 1) if n % 4 else (generate_text(n).upper(), 0)
        for n in range(800)
    ]
    model = QualityModel.fit(make_examples_df(spark, texts), max_examples=200)
    importances = model.influences()
    assert max(importances, key=importances.get) == ("capital_share",)
    normal_score, uppercase_score = scores(
        spark, model, [generate_text(900), generate_text(900).upper()]
    )
    assert normal_score > 0.9 > 0.1 > uppercase_score
