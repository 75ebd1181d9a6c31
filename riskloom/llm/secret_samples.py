"""Synthetic training tokens for the secret scanner's Markov models, for unlabelled corpora."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import sample

_TWO_WORDS_PATTERN = r"(?<![\p{L}\p{N}])[A-Za-z][a-z]{1,14} [a-z]{2,15}(?![\p{L}\p{N}])"


def generate_labelled_tokens(
    docs: DataFrame, sample_size: int = 1_000, max_per_label: int = 10_000
) -> DataFrame:
    """Generate (token, is_random) rows, with at most ``max_per_label`` tokens per label.

    Negative examples are word bigrams from about ``sample_size`` documents, formatted like code
    identifiers and paths. Positive examples are hash digests in common API key encodings.
    """
    phrases = sample(docs, sample_size).select(
        F.explode(F.regexp_extract_all("text", F.lit(_TWO_WORDS_PATTERN), 0)).alias(
            "phrase"
        )
    )
    sampled_phrases = (
        phrases.distinct().orderBy(F.xxhash64("phrase"), "phrase").limit(max_per_label)
    )
    negatives = sampled_phrases.select(
        _synthetic_identifier(F.col("phrase")), F.lit(False)
    )
    positives = docs.sparkSession.range(max_per_label).select(
        _synthetic_secret(F.col("id")), F.lit(True)
    )
    return negatives.union(positives).toDF("token", "is_random")


def _synthetic_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.pmod(F.hash(phrase, F.lit("number")), F.lit(2_100)).cast("string")
    styles = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[
            join_words(F.concat(F.lit("   "), phrase, F.lit("  ")), separator)
            for separator in "_-"
        ],
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        F.concat(join_words(F.initcap(phrase), ""), F.right(number, F.lit(1))),
        join_words(F.concat_ws(" ", phrase, number, phrase), "-"),
    ]
    return _choose_by_hash(styles, phrase)


def _synthetic_secret(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(hex_digest)), F.lit(40))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        F.left(hex_digest, F.lit(32)),
        F.upper(F.left(hex_digest, F.lit(32))),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    return _choose_by_hash(encodings, seed)


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return F.array(*choices)[F.pmod(F.hash(seed), F.lit(len(choices)))]
