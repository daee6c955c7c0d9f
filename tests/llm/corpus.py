"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from functools import cache

import duckdb
from tokenizers import Tokenizer

from promolens.llm.tokenizing import read_tokenizer
from tests.helpers import create_df

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "suspect",
    "place",
    "key",
    "node",
    "_slice",
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "École",
    "école",
    "a b  c",
    "😀 漢字 \x00 nul",
    "it's  they'll,\n\n  1234.5 <|endoftext|> .. ",
    "x" * 5000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a list of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfglmnprstv" for vowel in "aeiou"]

    def make_word(word_id):
        return "".join(
            syllables[word_id // 60**position % 60]
            for position in range(1 + word_id % 3)
        )

    return [make_word(rng.randrange(vocab_size)) for _ in range(num_words)]


def text_of(seed, num_words):
    return " ".join(generate_text(seed, num_words))


def build_edge_case_rows():
    """Build rows with unusual and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, text_of("long", 250_000)]
    duplicate_row = (-7, text_of("repeated", 30))
    bad_id_rows = [
        (-8, text_of(1, 30)),
        (-8, text_of(2, 30)),
        (None, text_of(3, 30)),
        (None, None),
    ]
    return [*enumerate(texts, 2**40), duplicate_row, duplicate_row, *bad_id_rows]


def create_documents_df(spark, rows, partitions=3):
    return create_df(spark, "doc_id BIGINT, text STRING", rows).repartition(partitions)


def with_conflicting_columns(docs_df):
    extra_cols = [f"string(NULL) AS `{name}`" for name in CONFLICTING_COLUMNS]
    return docs_df.selectExpr("*", *extra_cols, "map('k', 1) AS attributes")


@cache
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def run_duckdb_query(statement, data_dir):
    """Run a DuckDB statement against the corpus tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(statement).fetchall()
