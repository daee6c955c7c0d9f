"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the output of the previous stage and the data directory, which holds
``documents``, ``labels`` and ``benchmark`` as Parquet. Every stage except packing only filters
rows and preserves all columns, regardless of their names. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from promolens.core.scratch import materialize
from promolens.llm.decontamination import drop_contaminated
from promolens.llm.exact_dedup import drop_exact_duplicates
from promolens.llm.near_dedup import drop_near_duplicates
from promolens.llm.packing import assemble_sequences, pack_documents
from promolens.llm.queries import EOD_TOKEN_ID, read, load_training_labels
from promolens.llm.toxicity import drop_toxic, fit_toxicity
from promolens.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labelled documents in ``sf_dir`` and drop the rows it flags.

    Rows are classified by their text only. Null and empty texts are kept.
    """
    model = fit_toxicity(
        read(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Clusters use a similarity threshold of 0.8 on 5-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    An empty text produces a single end-of-document token.
    """
    return pack_documents(docs, EOD_TOKEN_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and write its training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    segments_df = run(build_session(), args.data)
    assemble_sequences(segments_df, pad_id=EOD_TOKEN_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
