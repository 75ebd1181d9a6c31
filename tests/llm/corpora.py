"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
SYLLABLES = {
    "aa": "ta ke mi no ru sa ko".split(),
    "bb": "ból grz wyd ść pch ęt".split(),
    "cc": "жи ла мо ту ре на".split(),
}
TOXIC_WORDS = ("blorgface", "snarfwit", "grubnoz")
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row size count label score fingerprint group doc item hash words number weight target "
    "split spans hex value a.b`c"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, num_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_toxic_text(seed: int, num_words: int = 60) -> str:
    """Generate text with about one synthetic toxic word per thirty words."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(max(2, num_words // 30)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and huge texts, and duplicate rows and IDs."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "aa", None),
        (9004, "12 + 34 = 46 …\U0001f600", None, None),
        (9005, generate_text(1, 60_000), "aa", "books"),
        (9006, "Ta", "aa", "web"),
        (9007, "TA\u00a0ke\u2028mi\x00no <|endoftext|>  İß", "aa", "Web"),
        *[(9008, generate_text(2), "aa", "web")] * 3,
        (9008, generate_text(3), "aa", "books"),
        (None, generate_text(4), "aa", "web"),
        (None, None, None, None),
        (-(2**63), generate_text(5), "aa", "\U0001f600"),
        (2**63 - 1, generate_text(6), "aa", "\uff21"),
    ]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema; missing trailing fields are null."""
    fields = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields.items())
    )


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows)).coalesce(2)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to `folder` as Parquet, with the conflicting columns appended."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        data = to_arrow_table(table_name, tables.get(table_name, []))
        for column in CONFLICTING_COLUMN_NAMES:
            data = data.append_column(
                column, pa.array([column] * len(data), pa.string())
            )
        pq.write_table(data, folder / f"{table_name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read the named table's standard columns as tuples, without using Spark."""
    data = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(SCHEMAS[table_name])
    )
    return [tuple(row.values()) for row in data.to_pylist()]
