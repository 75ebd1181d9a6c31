"""End-to-end pipeline tests: a synthetic corpus with known defects, edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    generate_toxic_text,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    clean = {n: generate_text(100 + n, 120) for n in range(300)}
    toxic = {n: generate_toxic_text(n, 120) for n in range(1000, 1060)}
    duplicates = {2000 + n: clean[n].upper() for n in range(10)}
    contaminated = {
        3000 + n: f"{generate_text(-n, 400)} {generate_text(5000 + n, 20)}"
        for n in range(5)
    }
    texts = clean | toxic | duplicates | contaminated
    data_dir = write_corpus(
        tmp_path / "data",
        documents=[(n, text, "aa", f"s{n % 4}") for n, text in texts.items()]
        + make_edge_case_documents(),
        labels=[(n, 1, int(n in toxic)) for n in texts if n % 3],
        benchmark=[(n, generate_text(5000 + n, 20)) for n in range(8)],
    )
    output_dir = tmp_path / "output"
    packed_rows = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()

    table_paths = [f"{data_dir}/documents.parquet"]
    table_paths += [
        f"{output_dir}/{name}/version=1" for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert len({spark.read.parquet(path).schema for path in table_paths}) == 1
    raw, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in spark.read.parquet(path).collect())
        for path in table_paths
    )
    assert raw - non_toxic == Counter(toxic.keys())
    assert non_toxic - deduplicated == Counter(
        [*duplicates, 9002, 9003, 9008, 9008, None]
    )
    assert deduplicated - decontaminated == Counter(contaminated.keys())
    assert mixed.keys() <= decontaminated.keys()
    assert max(mixed[n] for n in clean) == 3
    assert Counter(row.doc_id for row in packed_rows) == mixed

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == len(
        packed_rows
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert (packed_df.columns, packed_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
