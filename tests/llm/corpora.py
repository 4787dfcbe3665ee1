"""Small test corpora. All data is synthetic, including the credentials and malformed texts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import arrow_table, frame
from tillhouse.schemas import LONG, TEXT, columns

DOCUMENTS = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
BENCHMARK = columns(item_id=LONG, text=TEXT)
PAGES = columns(page_id=LONG, url=TEXT, html=TEXT)

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = """row_key key document blob secrets cleaned host path rule verdict label kept owner count size shard
    slot ids content n_words component_id contaminated rejected row place token _key_hash""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "1 2 3 4",
    "1 2 3 4 5",
    "nul\0byte \x1c and\u00a0wide\u2003space\u0085 \u3000 here",
    "İstanbul ΣΟΦΟΣ ſecret=abcdefgh toKen=abcdefgh É e\u0301 😀😀 日本語のテキスト",
    "<|endoftext|> it's <|startoftext|>'ll",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "token=secret: abcdefgh 😀 PASSWORD' = 'abcd.efgh api_key:AKIAAAAAAAAAAAA1 AKIASHORT",
    "x" * 300_000,
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words with little overlap between seeds."""
    rng = Random(seed)
    syllables = (
        "an ble ción de é for ing ka lo mü nt or pa qu re st th um ver wh".split()
    )
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    rng, edited = Random(seed), list(words)
    for edit in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(3)] = [
            f"edit{seed}x{edit}"
        ] * rng.randrange(2)
    return edited


def documents(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples that start with ``doc_id`` and ``text``."""
    return frame(spark, DOCUMENTS, docs).repartition(3)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    item = generate_words(1, 40)
    original = generate_words(2, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(generate_words(3, 150_000), original),
        text_of(original),
        text_of(original).upper(),
    ]
    texts += [
        text_of(apply_random_edits(original, 4, 1)),
        text_of(generate_words(5, 80), item),
        text_of(generate_words(6, 70), ["token=made-up-1"]),
    ]
    languages = [None, "aa", "bb"]
    sources = [None, "", "a", "A "]
    docs = [
        (n - 5, text, languages[n % 3], sources[n % 4], None)
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[-1],
        docs[-2],
        docs[0],
        (2**62, text_of(original)),
        (None, text_of(original)),
        (None, None),
    ]
    docs += [
        (doc_id, text_of(generate_words(seed, 60)))
        for seed, doc_id in enumerate([None, None, 99, 99], 10)
    ]
    items = [
        (2, text_of(item)),
        (10, text_of(item)),
        (2, "One!"),
        (3, None),
        (4, "?!"),
        (None, "4 5"),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.COM/",
        "http://a.COM/",
        "ftp://é.net/es/" + "9" * 100_000,
    ]
    return {
        "documents": docs,
        "benchmark": items,
        "pages": [(n // 2 or None, url) for n, url in enumerate(urls)],
    }


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the three tables as Parquet, with ``CONFLICTING_COLUMN_NAMES`` as extra columns. Return the directory."""
    schemas: dict[str, StructType] = {
        "documents": DOCUMENTS,
        "benchmark": BENCHMARK,
        "pages": PAGES,
    }
    for name, schema in schemas.items():
        extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        records = [
            dict(zip(schema.names, record)) | extra_cols
            for record in tables.get(name, [])
        ]
        extended_schema = columns(
            schema, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, TEXT)
        )
        pq.write_table(
            arrow_table(extended_schema, records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table: str, *cols: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(cols)
        ).to_pylist()
    ]
