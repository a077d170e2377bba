"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve their input columns, including any extra ones. Empty input produces empty
output. Null text is processed as an empty string but remains null in the output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from ratingmill.llm import bpe, mixing, quality, secret_scan, simhash
from ratingmill.llm.queries import load_codec, read_corpus_table
from ratingmill.llm.rows import materialize
from ratingmill.session import build_session
from ratingmill.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a text quality classifier trained on the labels in `sf_dir`."""
    model = quality.fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Rows with null IDs are kept."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in each document's text with a redaction marker. No rows are dropped."""
    return secret_scan.redact(
        docs, secret_scan.BlobScanCache(spark, new_scratch_path(spark))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their ID."""
    return mixing.mix_corpus(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, source, token IDs, token count and lossless round-trip flag."""
    return bpe.encode(docs, load_codec(spark), round_trip=True).selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous is not None:
            previous.release()
        docs, previous = materialized.frame, materialized
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the tokens as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "destination", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.destination)


if __name__ == "__main__":
    main()
