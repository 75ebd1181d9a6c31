"""Tests that models and indexes give the same results after a save/load round trip."""

import numpy as np
import pytest

from riskloom.llm.language import LanguageModel
from riskloom.llm.neighbours import VectorIndex
from riskloom.llm.quality import QualityModel
from riskloom.llm.stored_models import load_model, save_model
from riskloom.llm.toxicity import ToxicityModel
from riskloom.sources.records import create_local_dataframe
from tests.llm.corpora import generate_toxic_text, generate_text, table

INFERENCE_BY_MODEL = {
    ToxicityModel: lambda model, docs_df: model.scores(docs_df),
    QualityModel: lambda model, docs_df: docs_df.select("doc_id", model.score()),
    LanguageModel: lambda model, docs_df: docs_df.select("doc_id", model.identify()),
}


@pytest.mark.parametrize("kind", INFERENCE_BY_MODEL)
def test_model_round_trip_preserves_scores(spark, tmp_path, kind):
    rows = [(n, generate_text(n, lang="bb"), "bb", 0) for n in range(90)]
    rows += [(n, generate_toxic_text(n), "aa", 1) for n in range(100, 130)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string, label int"
    )
    fitted = (
        kind.fit(docs_df, max_shipped=50)
        if kind is ToxicityModel
        else kind.fit(docs_df)
    )
    save_model(spark, fitted, str(tmp_path))
    loaded = load_model(spark, kind, str(tmp_path))
    before, after = (
        dict(INFERENCE_BY_MODEL[kind](model, docs_df).collect())
        for model in (fitted, loaded)
    )
    assert before == after
    assert before[0] != before[129]


def test_index_round_trip_preserves_neighbours(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 20)).tolist()))
    vectors_df = table(spark, "embeddings", rows)
    original = VectorIndex.build(vectors_df)
    save_model(spark, original, str(tmp_path))
    loaded = load_model(spark, VectorIndex, str(tmp_path))
    before, after = (
        sorted(index.search(vectors_df, 3).collect()) for index in (original, loaded)
    )
    assert before == after
    assert len(after) == 600
