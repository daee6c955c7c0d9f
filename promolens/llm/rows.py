"""Carrying, identifying, sampling and dropping document rows, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from promolens.core.frames import aggregate, union_by_name
from promolens.core.ranking import top_n_per_group
from promolens.core.scratch import materialize_with_metrics
from promolens.core.skew import add_bloom_flag, lookup_join
from promolens.functions.sql import quote_identifier

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "coalesce(CAST(text AS STRING), '')"

# Tells documents apart even where ids are null or used twice. Only repeated rows share one.
IDENTITY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT}))"


def nest_row(frame: DataFrame, **working: str | Column) -> DataFrame:
    """All columns in one struct, ``row``, so that none can clash with the ``working`` columns."""
    columns = (
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in working.items()
    )
    return frame.select(struct("*").alias("row"), *columns)


def unnest_row(frame: DataFrame, **outputs: str) -> DataFrame:
    """The columns in ``row`` followed by ``outputs``, which replace any of the same name."""
    names = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return frame.selectExpr(
        *(f"row.{quote_identifier(name)}" for name in names),
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in outputs.items()),
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Boxed ``docs``, left-joined to a stored table that has a row for some of their identities.

    The rows that a Bloom filter shows to have no finding, usually most, are not shuffled.
    """
    rows = add_bloom_flag(
        nest_row(docs, identity=IDENTITY), findings, "identity", "suspect"
    )
    judged = lookup_join(rows.where("suspect"), findings, "identity", "left")
    return union_by_name([rows.where("NOT suspect"), judged]).drop("suspect")


def filter_kept_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts``, one ``(identity, kept)`` for each of them, keep.

    Of kept rows that repeat both id and text, one is returned.
    """
    counted = aggregate(verdicts, ["identity"], kept="bool_or(kept)", copies="count(*)")
    touched, found = materialize_with_metrics(
        counted.where("NOT kept OR copies > 1").drop("copies"),
        "verdicts",
        repeats="count_if(kept)",
    )
    judged = join_findings(docs, touched)
    kept = judged.where("kept IS NULL").select("row")
    if found["repeats"]:
        once = top_n_per_group(judged.where("kept"), ["identity"], "string(row)", 1)
        kept = kept.union(once.select("row"))
    return unnest_row(kept)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """``(doc_id, text, label)`` for at most ``max_rows`` ids of ``labels``, drawn by their hash.

    Null ids and labels are left out. An id that is labelled twice takes its greater label, and
    one that has several texts takes the greatest.
    """
    known = labels.selectExpr(
        f"{DOC_ID} AS doc_id", "int(int(label) > 0) AS label"
    ).dropna()
    present = known.join(
        docs.selectExpr(f"{DOC_ID} AS doc_id").distinct(), "doc_id", "left_semi"
    )
    drawn = aggregate(present, ["doc_id"], label="max(label)")
    drawn = drawn.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")
    labelled = texts.join(broadcast(drawn), "doc_id")
    return top_n_per_group(labelled, ["doc_id"], "text DESC", 1).drop("place")
