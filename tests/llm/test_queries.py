"""Tests for the predefined corpus queries and the pipeline, on sample data and empty tables."""

import hashlib
import html
import re

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratingmill.llm import queries
from ratingmill.ready_made import plain_sql
from tests.comparison import assert_rows, assert_same_table, run_checks_concurrently
from tests.llm import plain
from tests.llm.samples import make_documents, random_text

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_vectors,
        queries.token_digests,
        queries.language_model_scores,
        queries.simhash_components,
        queries.secret_findings,
        queries.quality_scores,
        queries.repeated_passages,
        queries.page_texts,
        queries.source_mix,
        corpus_pipeline.run,
    )
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.fillna("")
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return run_checks_concurrently(
        request, lambda name: assert_rows(QUERIES[name](spark, str(data_dir)), [])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = pa.table(connection.sql(plain_sql(queries.nearest_vectors)))
    assert_same_table(queries.nearest_vectors(spark, sample_dir).toArrow(), expected)


def test_tokens_decode_to_original_text(spark, sample_dir, texts):
    digests = queries.token_digests(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(digests, texts.map(sha256).items())


def test_secret_findings_match_reference_spans(spark, sample_dir, texts):
    def hash_secret_spans(text):
        return sha256(
            ",".join(":".join(map(str, span)) for span in plain.base_secrets(text))
        )

    findings = queries.secret_findings(spark, sample_dir).select(
        "doc_id", "base_sha256"
    )
    assert_rows(findings, texts.map(hash_secret_spans).items())


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert held_out.score.sum() > 0.92 * held_out.base_score.sum()


def test_quality_model_has_high_per_class_recall_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.quality_scores(spark, sample_dir).where("held_out").toPandas()
    labelled = scores.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.95


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic passages: 80 words in 399 bytes, and 40 words in 400 bytes.
    short = " ".join(f"w{n:03}" for n in range(80))
    long = " ".join(f"éé{n:05}" for n in range(40)) + "."
    rows = [
        *enumerate(
            [f"<{short}>", f"({short})", f"[{long}]", f"é{long}!", long[::-1], None]
        )
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        [
            (0, 401, 0, 0, sha256(f"<{short}>")),
            (1, 401, 0, 0, sha256(f"({short})")),
            (2, 402, 400, 1, sha256("[]")),
            (3, 403, 400, 1, sha256("é!")),
            (4, 400, 0, 0, sha256(long[::-1])),
            (5, 0, 0, 0, sha256("")),
        ],
    )


def test_page_texts_extracts_article_content(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in words_per_block if words)

    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id").html
    extracted_df = queries.page_texts(spark, sample_dir).select("page_id", "text")
    assert_rows(extracted_df, pages.map(extract_article).items())


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, random_text(n, 100), "source") for n in range(40)]
    noisy_rows = [
        (n, random_text(n, 100).replace(" ", "### "), "source") for n in range(40, 60)
    ]
    # The password is a dummy value.
    secret_row = (60, f"{random_text(60, 99)} password=madeupword", "source")
    duplicates = [clean_rows[0], (61, clean_rows[1][1], "source")]
    make_documents(
        spark, [*clean_rows, *noisy_rows, secret_row, *duplicates]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = pa.table({"doc_id": range(20, 55), "quality": [1] * 20 + [0] * 15})
    pq.write_table(labels, tmp_path / "labels.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(encoded.doc_id) == {*range(40), 60}
    assert len(encoded) in (61, 62)
    assert encoded.lossless.all()
    token_ids = pa.array(encoded[encoded.doc_id == 60].token_ids)
    assert (
        queries.load_codec(spark)
        .decode(token_ids)[0]
        .as_py()
        .endswith(b" password=[REDACTED]")
    )
