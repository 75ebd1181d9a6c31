"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm import decontamination, queries
from riskloom.operators import skew
from tests.llm.corpora import generate_text, read_rows, table


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_overlaps(docs, items):
    shingled_items = {
        (item_id, frozenset(extract_shingles(text)))
        for item_id, text in items
        if extract_shingles(text)
    }
    shingled_docs = [
        (doc_id, extract_shingles(text)) for doc_id, text in {row[:2] for row in docs}
    ]
    return Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    )


def test_contaminated_pairs_match_brute_force(spark, any_corpus):
    expected = brute_force_overlaps(
        read_rows(any_corpus, "documents"), read_rows(any_corpus, "benchmark")
    )
    assert Counter(queries.benchmark_leaks(spark, any_corpus).collect()) == expected


@pytest.mark.parametrize(
    "broadcast_rows", [500_000, 0], ids=["small benchmark", "large benchmark"]
)
def test_finds_all_partial_overlaps_near_threshold(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    template = "Which of the following is true of it?"
    sizes = [1, 4, 5, 6, 9, 14, 19, 20, 21, 36, 37, 54, 69, 300]
    items = [(size, generate_text(size, size)) for size in sizes]
    items += [
        (1000 + size, f"{template} {generate_text(-size, size)}") for size in sizes
    ]
    docs = [(-1, template), (-2, generate_text(4, 4).upper())]
    for _, text in items * 8:
        words = text.split()
        words = words[: len(words) - rng.randint(0, len(words) // 4)]
        padding = generate_text(10_000 + len(docs), rng.choice([0, 30, 2_000]), "bb")
        docs.append((len(docs), f"{padding}\n{' -- '.join(words)} {padding}"))

    expected = brute_force_overlaps(docs, items)
    assert 0.8 in {overlap for _, _, overlap in expected}
    assert len({doc_id for doc_id, _, _ in expected}) < len(docs) - 30
    pairs_df = decontamination.find_contaminated_pairs(
        table(spark, "documents", docs), table(spark, "benchmark", items)
    )
    assert Counter(pairs_df.collect()) == expected


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, odd_corpus):
    docs_df, items_df = (
        queries.load(spark, odd_corpus, name) for name in ("documents", "benchmark")
    )
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    expected = [
        row
        for row in docs_df.collect()
        if row.text not in (generate_text(3), generate_text(4))
    ]
    assert clean_df.columns == docs_df.columns
    assert Counter(clean_df.collect()) == Counter(expected)
