"""Benchmark decontamination using size-partitioned MinHash containment search.

A document contains a benchmark item if it has at least a given fraction of the item's word
shingles. Fixed-length Jaccard signatures cannot detect this, because a short item is a negligible
part of a long document. Following LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned
by size and each partition gets its own sketch parameters:

* An item's sketch holds its k lowest shingle hashes. The partition's k exceeds the number of
  shingles its largest item may be missing, so a containing document always shares some of them
  and there are no false negatives.
* A document's sketch holds its hashes up to the maximum hash in the sketches of the partitions it
  is long enough to contain. The sketch therefore grows with document length (Broder, 1997).

Candidate pairs whose sketches overlap enough are verified against the actual shingles. Only
built-in Spark SQL functions are used. The search scans the texts twice but never shuffles them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import row_key
from riskloom.operators.skew import broadcast_if_small, lookup_join, prefilter_by_keys
from riskloom.policy import SEED
from riskloom.sources.workspace import Scratch, materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A containing document shares at least this many sketch values, which filters out chance matches.
_GUARANTEED_MATCHES = 2


def find_contaminated_pairs(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each document containing an item (item_id, text).

    Words are case-insensitive runs of letters and digits. Containment is the fraction of the
    item's distinct shingles found in the document, and ``min_containment`` is inclusive. A text
    shorter than ``shingle_words`` forms a single shingle, so such an item only matches a document
    with exactly the same words. Texts that are null or have no words never match. Duplicate rows
    are reported once, and null ids are kept.
    """
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        matches = scratch.save(
            _find_matches(docs, items, min_containment, shingle_words, scratch)
        )
        item_ids = items.select(_item_key(_words()).alias("item"), "item_id").distinct()
        pairs = lookup_join(matches, item_ids, items.count(), ["item"], spread_by="doc")
        return materialize(
            pairs.select("doc.doc_id", "item_id", "containment"), "leaks"
        )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the documents that contain no benchmark item, keeping duplicates and all columns."""
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        matches = _find_matches(docs, items, min_containment, shingle_words, scratch)
        contaminated = materialize(matches.select("doc").distinct(), "leaks")
    keyed_docs = docs.select(_doc_key(docs), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated, contaminated.count()), "doc", "left_anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float,
    shingle_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Return (doc, item, containment) matches between distinct documents and item texts."""
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    tokenised = (
        items.select(_words().alias("words")).where(F.size("words") > 0).distinct()
    )
    shingles = F.array_distinct(
        F.transform(
            _word_windows(shingle_words),
            lambda window: _shingle_text(window, shingle_words),
        )
    )
    item_shingles = scratch.save(
        tokenised.select(
            _item_key(F.col("words")).alias("item"), shingles.alias("shingles")
        )
    )
    sketches = scratch.save(_build_item_sketches(item_shingles, min_containment))
    texts = docs.select(_doc_key(docs), "text")
    candidates = scratch.save(_find_candidate_pairs(texts, sketches, shingle_words))
    overlaps = _count_shared_shingles(candidates, texts, item_shingles, shingle_words)
    verified = overlaps.where(
        F.col("shared") >= _required_shingle_count(F.col("size"), min_containment)
    )
    return verified.select(
        "doc", "item", (F.col("shared") / F.col("size")).alias("containment")
    )


def _build_item_sketches(item_shingles: DataFrame, min_containment: float) -> DataFrame:
    """Return (item, size_class, required, matches, place, hash), one row per item sketch value.

    A containing document has at least ``required`` of the item's shingles and ``matches`` of its
    sketch values. Shingles common to many items, such as template text, are ranked last;
    otherwise any document with the template would become a candidate for all of those items.
    """
    hashes = item_shingles.select(
        "item",
        F.explode(F.transform("shingles", lambda shingle: F.xxhash64(shingle))).alias(
            "hash"
        ),
    )
    common_hashes = (
        hashes.groupBy("hash")
        .agg(F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    with_frequency = lookup_join(
        hashes,
        common_hashes,
        common_hashes.count(),
        ["hash"],
        "item",
        keep_unmatched=True,
    )
    ranked = with_frequency.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("users", "hash")))["hash"].alias("hashes")
    )

    size = F.size("hashes")
    size_class = F.ceil(F.log2(size))
    max_size = F.pow(F.lit(2), size_class).cast("long")
    sketch_size = F.least(
        size,
        max_size
        - _required_shingle_count(max_size, min_containment)
        + _GUARANTEED_MATCHES,
    )
    required = _required_shingle_count(size, min_containment)
    return ranked.select(
        "item",
        size_class.alias("size_class"),
        required.alias("required"),
        (sketch_size - (size - required)).alias("matches"),
        F.posexplode(F.slice("hashes", 1, sketch_size.cast("int"))).alias(
            "place", "hash"
        ),
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (doc, item) pairs whose sketch overlap is large enough for containment."""
    partitions = sketches.groupBy("size_class").agg(
        F.max("hash").alias("ceiling"),
        F.min("required").alias("required"),
        F.count("*").alias("n"),
    )
    partitions = sorted(partitions.collect(), key=lambda partition: partition.ceiling)
    max_hash = F.lit(None).cast("long")
    for partition in partitions:
        is_long_enough = _shingle_count(shingle_words) >= partition.required
        max_hash = F.when(is_long_enough, partition.ceiling).otherwise(max_hash)

    def build_doc_sketches(df: DataFrame) -> DataFrame:
        tokenised = df.select("doc", _words().alias("words")).withColumn(
            "ceiling", max_hash
        )
        return (
            _explode_shingles(tokenised, shingle_words)
            .select("doc", "ceiling", F.xxhash64("shingle").alias("hash"))
            .where(F.coalesce(F.col("hash") <= F.col("ceiling"), F.lit(False)))
            .drop("ceiling")
        )

    index = sketches.select("hash", "item", "place", "matches")
    index_size = sum(partition.n for partition in partitions)
    shared_hashes = lookup_join(
        build_doc_sketches(texts),
        index,
        index_size,
        ["hash"],
        "doc",
        like=build_doc_sketches(texts.sample(0.01, SEED)),
    )
    match_counts = shared_hashes.groupBy("doc", "item", "matches").agg(
        F.count_distinct("place").alias("n")
    )
    return match_counts.where(F.col("n") >= F.col("matches")).select("doc", "item")


def _count_shared_shingles(
    candidates: DataFrame,
    texts: DataFrame,
    item_shingles: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Return (doc, item, size, shared) with the exact shingle overlap of each candidate pair."""
    exploded_items = item_shingles.select(
        "item", F.size("shingles").alias("size"), "shingles"
    ).select("item", "size", F.explode("shingles").alias("shingle"))
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc"), candidates.count()),
        "doc",
        "left_semi",
    )
    doc_shingles = _explode_shingles(
        candidate_docs.select("doc", _words().alias("words")), shingle_words
    )
    relevant_shingles = prefilter_by_keys(
        doc_shingles, exploded_items, ["shingle"]
    ).distinct()
    expected_shingles = lookup_join(
        candidates, exploded_items, exploded_items.count(), ["item"], spread_by="doc"
    )
    shared_shingles = expected_shingles.join(
        relevant_shingles, ["doc", "shingle"], "left_semi"
    )
    return shared_shingles.groupBy("doc", "item", "size").agg(
        F.count("*").alias("shared")
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _shingle_count(shingle_words: int) -> Column:
    return F.greatest(F.size("words") - shingle_words + 1, F.lit(1))


def _word_windows(shingle_words: int) -> Column:
    """Return all sliding windows over the ``words`` column as structs, including duplicates."""
    shifted = [
        F.slice("words", offset + 1, _shingle_count(shingle_words))
        for offset in range(shingle_words)
    ]
    return F.arrays_zip(
        *[words.alias(f"word{offset}") for offset, words in enumerate(shifted)]
    )


def _shingle_text(window: Column, shingle_words: int) -> Column:
    return F.concat_ws(
        " ", *[window[f"word{offset}"] for offset in range(shingle_words)]
    )


def _explode_shingles(tokenised: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, avoiding lambdas so that codegen applies."""
    other_columns = tokenised.drop("words").columns
    windows = tokenised.select(
        *other_columns, F.explode(_word_windows(shingle_words)).alias("window")
    )
    return windows.select(
        *other_columns, _shingle_text(F.col("window"), shingle_words).alias("shingle")
    )


def _required_shingle_count(size: Column, min_containment: float) -> Column:
    """Return how many of ``size`` shingles must match, using decimals to avoid float error."""
    return F.ceil(size * F.lit(min_containment).cast("decimal(10,9)")).cast("long")


def _doc_key(docs: DataFrame) -> Column:
    return row_key(docs.select("doc_id", "text")).alias("doc")


def _item_key(words: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", words)))
