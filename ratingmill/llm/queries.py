"""Queries that run each corpus operator over a full table and return a compact report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.llm import (
    bpe,
    html_extraction,
    language_model,
    mixing,
    quality,
    repeats,
    search,
    secret_scan,
    simhash,
)
from ratingmill.llm.rows import materialize, text_bytes
from ratingmill.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: documents, labels, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.BytePairCodec:
    """Load the byte-level BPE vocabulary, by default from the local directory in TOKENIZER_DIR."""
    vocab_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return bpe.BytePairCodec.load(spark, f"{vocab_dir}/{RANK_FILE}")


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches of every 100th embedding, quantised to 1/1024."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantise("embedding", 1024).alias("embedding")
    )
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return bpe.encode(
        docs, load_codec(spark, tokenizer_dir), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a language model trained on 90% of the corpus."""
    scores = language_model.score_documents(
        read_corpus_table(spark, data_dir), assign_fold(10) != 0
    )
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    components = simhash.near_duplicate_components(read_corpus_table(spark, data_dir))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets. A persistent `ledger_dir` makes later scans incremental."""
    cache = secret_scan.BlobScanCache(spark, ledger_dir or new_scratch_path(spark))
    scanned_df = secret_scan.scan(read_corpus_table(spark, data_dir), cache)
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = F.coalesce(assign_fold(3) == 1, F.lit(True))
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return quality.with_quality_score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicated byte and span counts, and a digest of the remaining text."""
    return repeats.remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count the default mix takes from each document, with its source's target."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    ).frame
    return mixing.plan_mix(sizes, size=F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
