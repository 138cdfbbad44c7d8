"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but
the last preserve the document columns, including any extra ones. Every stage processes texts without
truncation, accepts nulls in ids and other columns, and returns an empty result for empty input. Usage:

    spark-submit --conf spark.tierhouse.pseudonyms.secret=... corpus_pipeline.py <tables> <new output dir>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.decontamination import decontaminate
from tierhouse.llm.jaccard import drop_near_duplicates
from tierhouse.llm.pseudonyms import pseudonymize
from tierhouse.llm.quality import drop_low_quality
from tierhouse.llm.queries import (
    SECRET_CONFIG_KEY,
    pack_with_checksums,
    get_pseudonym_secret,
    read_trusted_ids,
)
from tierhouse.queries.inputs import read_input
from tierhouse.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language, using a model trained on those labelled good.

    Null and empty texts are dropped, and documents exactly at the threshold are kept. A null language uses
    the threshold across all languages. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates.

    Identical rows collapse to one, and ties on id are broken by text hash. Null and empty texts
    form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage, including all duplicates. Null and empty texts are kept."""
    return decontaminate(docs, read_input(spark, sf_dir, "benchmark"))


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars``, since replacing a month name can change the text length.

    Null and empty texts are unchanged, and duplicate rows get the same pseudonyms.
    """
    return pseudonymize(docs, get_pseudonym_secret(spark)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence.

    A null or empty text yields only the EOS token. Duplicate rows are all packed, and ties on id are ordered by text hash.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    The first stage drops null and empty texts, and the second drops duplicates. Long texts are not truncated,
    extra columns and nulls in other columns pass through, and empty input produces an empty result.
    """
    docs = read_input(spark, sf_dir, "documents")
    previous = None
    for _, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir))
        if previous:
            previous.folder.discard()
        docs, previous = staged.rows, staged
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if not session.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(f"set {SECRET_CONFIG_KEY}, or anyone could undo the pseudonyms")
    run(session, args.tables).write.parquet(args.output)
