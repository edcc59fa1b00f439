"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOC_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address bucket carried component count guess id kept leaks length n n_words offset part piece"
    " rule row sections shard shelf size spans text_hash token"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "naïve 日本語 😀\u00a0end\u2003",
    "a\x00 b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefgé日"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(count)]


def generate_passage(language: str, count: int, seed: int = 0) -> str:
    """Generate a passage of ``count`` words in the synthetic language "ka" or "ze"."""
    vocabulary = generate_words(
        random.Random(language), 200, {"ka": "kaloimu", "ze": "zerwstö"}[language]
    )
    return " ".join(random.Random(seed).choices(vocabulary, k=count))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_docs_df(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns operators must ignore."""
    return with_conflicting_columns(make_df(spark, docs, DOC_SCHEMA).repartition(3))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def generate_repetitive_corpus(seed: int) -> list[tuple]:
    """Generate docs with shared passages, duplicates, periodic text and edge-case texts and IDs."""
    rng = random.Random(seed)
    passages = [generate_words(rng, 60) for _ in range(6)]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(40)
            words += rng.choice(passages)[start : start + rng.randint(3, 40)]
            words += generate_words(rng, rng.randrange(12))
        texts.append(
            "".join(word + rng.choice([" "] * 30 + ["\n", "\t "]) for word in words)
        )
    for period in range(1, 12):
        periodic_words = generate_words(rng, period) * 30
        texts += [
            " ".join(periodic_words[: 20 + period]),
            " ".join(generate_words(rng, period) * 40),
        ]
    texts += ["\x00" * 49, "\x00" * 50, "\x00" * 61]
    texts += ["é" * 40, "è" + "é" * 25, "ab" * 200, "ba" * 30]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    docs = list(enumerate(texts, -5))
    edge_case_id_docs = [
        (None, " ".join(passages[0])),
        (None, None),
        (3, " ".join(passages[1])),
    ]
    return docs + rng.choices(docs, k=10) + edge_case_id_docs
