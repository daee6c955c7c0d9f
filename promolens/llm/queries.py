"""Queries that run the corpus operators on a data directory and report on every input row.

The ``*_SQL`` constants are equivalent DuckDB queries, used to verify the results independently.
"""

from pyspark.sql import DataFrame, SparkSession

from promolens.core.frames import create_literal_df
from promolens.core.scratch import materialize
from promolens.llm import toxicity
from promolens.llm.decontamination import flag_contaminated
from promolens.llm.exact_dedup import build_index, find_exact_duplicates
from promolens.llm.minhash import MinHash
from promolens.llm.near_dedup import find_near_duplicates
from promolens.llm.packing import pack_documents
from promolens.llm.quality import fit_quality_model, score_quality
from promolens.llm.rows import TEXT
from promolens.llm.sharding import assign_shards
from promolens.llm.substring_dedup import remove_repeated_passages
from promolens.llm.url_filter import host_links, classify_urls
from promolens.sources.tables import get_table_path

EOD_TOKEN_ID = 1
NUM_SHARDS = 8
QUALITY_THRESHOLD = 0.3

# Holdout documents are excluded from training so that each classifier can be evaluated on them.
HOLDOUT_PREDICATES = {
    "quality": "crc32(CAST(doc_id AS STRING)) % 5 <=> 0",
    "toxic": "crc32(CAST(doc_id AS STRING)) % 3 <=> 1",
}

URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``(doc_id, label)`` for the documents outside this label's holdout set."""
    train_df = read(spark, data_dir, "labels").where(
        f"NOT ({HOLDOUT_PREDICATES[label]})"
    )
    return train_df.selectExpr("doc_id", f"{label} AS label")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored_df: DataFrame, label: str, threshold: float, *extra_cols: str
) -> DataFrame:
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATES[label]} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
        *extra_cols,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted to the training labels."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), "quality", QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its highest-scoring clause."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    scored_df = toxicity.score_toxicity(docs, model)
    return _select_predictions(
        scored_df, "toxic", toxicity.DEFAULT_THRESHOLD, "n_clauses", "worst_clause"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the host link graph."""
    pages = read(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, "verdict STRING, host STRING, path STRING"
    )
    return classify_urls(pages.select("page_id", "url"), rules, host_links(pages)).drop(
        "url"
    )


RULED_URLS_SQL = """
WITH rules(verdict, suffix, prefix) AS (VALUES ('allow', 'com', '/'),
    ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, and report the best match for each."""
    benchmark = read(spark, data_dir, "benchmark")
    return flag_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return find_exact_duplicates(build_index(_read_texts(spark, data_dir))).drop(
        "identity"
    )


EXACT_COPY_GROUPS_SQL = """
WITH normalized AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates and mark the document to keep in each connected component.

    Two documents are linked if their 5-word shingles have a Jaccard similarity of at least 85%.
    """
    return find_near_duplicates(_read_texts(spark, data_dir), MinHash(percent=85)).drop(
        "identity"
    )


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM split),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)),
sets AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id),
members AS (SELECT * FROM shingled JOIN sets USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS total, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM split),
phrased AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed),
judged AS (
    SELECT *, place + 12 <= total AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM phrased),
marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, and its checksum."""
    return pack_documents(_read_texts(spark, data_dir), EOD_TOKEN_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in byte-balanced shards, clustered by size, language and source."""
    metadata_df = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        f"bigint(octet_length({TEXT})) + 1 AS size",
        f"crc32({TEXT}) AS text_crc32",
        f"xxhash64({TEXT}) AS text_hash",
    )
    assigned_df = assign_shards(
        materialize(metadata_df, "metadata"),
        size="size",
        dimensions=["ln(size)", "lang", "source"],
        group="text_hash",
        shards=NUM_SHARDS,
    )
    return assigned_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
