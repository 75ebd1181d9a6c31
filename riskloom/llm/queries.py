"""Queries that run the corpus operators on the standard tables, as ``query(spark, data_dir)``.

``data_dir`` contains each table as ``<name>.parquet``: documents (doc_id, text, lang, source),
labels (doc_id, quality, toxic), benchmark (item_id, text), pages (page_id, url, html) and
embeddings (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import decontamination, simhash, token_shards
from riskloom.llm.documents import is_held_out, join_labels
from riskloom.llm.language import LanguageModel
from riskloom.llm.main_text import main_text
from riskloom.llm.mixing import Mix, round_robin_weights
from riskloom.llm.neighbours import VectorIndex
from riskloom.llm.quality import QualityModel
from riskloom.llm.secret_samples import generate_labelled_tokens
from riskloom.llm.toxicity import ToxicityModel
from riskloom.sources.workspace import new_scratch_path

SCORE_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth vector id."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated document with its benchmark item and the fraction matched."""
    docs = load(spark, data_dir, "documents")
    items = load(spark, data_dir, "benchmark")
    return decontamination.find_contaminated_pairs(docs, items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of four folds from training."""
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    examples = join_labels(
        docs, load(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    return _predictions(ToxicityModel.fit(examples).scores(docs), held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    texts = load(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one of five folds from training."""
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out(folds=5, fold=0)
    examples = join_labels(
        docs, load(spark, data_dir, "labels").where(~held_out), "quality"
    )
    score = QualityModel.fit(examples).score()
    return _predictions(docs.select("doc_id", score.alias("score")), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and all languages present in it.

    One of four folds is held out from training.
    """
    docs = load(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    prediction = LanguageModel.fit(docs.where(~held_out)).identify()
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        F.array_join("verdict.mixture.lang", ",").alias("languages"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read them back and summarise each one."""
    return pack_and_read_back(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "token-shards")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return standard_mix(docs).allocation()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with round-robin source weights 5, 2, 1 and at most three epochs."""
    return Mix.plan(
        docs, round_robin_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def pack_and_read_back(docs: DataFrame, folder: str) -> DataFrame:
    """Write token shards to ``folder`` and read back (doc_id, start, n_tokens, ids_crc32)."""
    tokenizer = token_shards.load_tokenizer(TOKENIZER_FILE)
    token_shards.write_shards(docs, folder, tokenizer, END_OF_DOCUMENT_ID)
    stored = token_shards.read_shards(docs.sparkSession, folder, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    scored = scores.select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
