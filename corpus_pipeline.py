"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, pseudonymize.

Each stage takes the session, the previous stage's output, and the input table directory. Stage
outputs are written to Parquet, so losing an executor recomputes only part of one stage. All stages
but the last preserve their input columns, including extra ones. Empty input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from reelstream.llm import decontamination, pieces, quality_rules, simhash, surrogates
from reelstream.llm.corpus import read_input
from reelstream.llm.queries import get_surrogate_key
from reelstream.session import build_session
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import replace_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or unlike any known language."""
    return quality_rules.drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to a single row with the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table; keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` to match. No rows are dropped."""
    return surrogates.replace_personal_data(docs, get_surrogate_key(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, verified by decoding; null text yields null ids."""
    return pieces.encode_documents(docs, pieces.load_vocabulary())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", pseudonymize),
    ("sentencepiece", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's result under ``output``."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    given = parser.parse_args()
    run_pipeline(build_session(), given.tables, given.output).show()
