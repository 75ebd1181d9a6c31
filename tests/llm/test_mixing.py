"""Tests for source mixing: targets against a reference, and weighted interleaving of the output."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import Mix
from riskloom.operators import skew
from riskloom.sources.records import create_local_dataframe
from tests.llm.corpora import read_rows, table, write_corpus


def size(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def assert_meets_targets(spark, data_dir):
    docs = read_rows(data_dir, "documents")
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in docs:
        sizes[source] += size(text)
    rows = queries.source_mix(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], size(row[1])) for row in docs
    )
    for row in rows:
        assert row.taken == row.size * row.copies <= 3 * row.size
        rows_by_source[row.source].append(row)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    max_doc_size = max((row.size for row in rows), default=0)
    assert abs(sum(row.taken for row in rows) - sum(sizes.values())) <= max_doc_size / 2


def test_each_source_is_within_one_document_of_target(spark, any_corpus):
    assert_meets_targets(spark, any_corpus)


def test_redistributes_excess_iteratively_when_sources_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    rows = [(n, "w " * (1 + n % 7), None, "hot") for n in range(3_000)]
    rows += [(10_000 + n, "w " * (n % 150), None, f"s{n % 150}") for n in range(300)]
    assert_meets_targets(spark, write_corpus(tmp_path, documents=rows))


@pytest.fixture(scope="module")
def three_sources(spark):
    rows = [(n, "w " * (1 + n % 5), None, "abc"[n % 3]) for n in range(1_500)]
    weights = [("a", 3.0), ("b", 1.0), ("b", None), ("absent", 9.0)]
    docs_df = table(spark, "documents", rows)
    return docs_df, create_local_dataframe(
        spark, weights, "source string, weight double"
    )


def test_every_output_prefix_matches_weights_regardless_of_partitioning(three_sources):
    docs_df, weights_df = three_sources
    mix = Mix.plan(docs_df, weights_df, budget_share=0.8)
    ordered_rows = mix.documents_in_order().collect()
    running_imbalance = accumulate(
        size(row.text) * {"a": 1, "b": -3}[row.source] for row in ordered_rows
    )
    assert max(map(abs, running_imbalance)) <= 4 * 5
    assert sum(size(row.text) for row in ordered_rows) == pytest.approx(
        0.8 * 4_500, abs=3
    )
    first_epoch = [row.doc_id for row in ordered_rows if row.source == "a"][:500]
    assert first_epoch != sorted(first_epoch) == list(range(0, 1_500, 3))
    assert Counter(mix.documents().collect()) == Counter(ordered_rows)

    repartitioned_mix = Mix.plan(docs_df.repartition(5), weights_df, budget_share=0.8)
    assert repartitioned_mix.documents_in_order().collect() == ordered_rows


def test_repeats_documents_as_allocated_and_preserves_columns(spark, odd_corpus):
    docs_df = queries.load(spark, odd_corpus, "documents")
    mix = queries.standard_mix(docs_df)
    allocated = Counter()
    for row in mix.allocation().collect():
        allocated[row.doc_id, row.source] += row.copies
    sampled_rows = mix.documents().collect()
    assert set(sampled_rows) <= set(docs_df.collect())
    assert Counter((row.doc_id, row.source) for row in sampled_rows) == allocated
