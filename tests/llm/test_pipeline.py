"""Tests for the corpus pipeline stages and standalone jobs, using the sample tables and edge-case rows."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from snapstrata.llm import jobs, jobs_sql
from snapstrata.session import materialize, run_all
from snapstrata.sources.literal import literal_rows
from snapstrata.sources.snapshots import read_table
from tests.support import query_duckdb, assert_matches_sql, values


def ids(table):
    return {doc_id for (doc_id,) in table.select("doc_id").collect()}


def run_stages(spark, docs, data_dir):
    """Run the pipeline and return each stage's output, keyed by stage name."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return outputs


def test_every_stage_takes_effect_and_handles_edge_case_rows(spark, sample_dir):
    sample, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean = sample.join(
        labels.filter("quality = 1 AND toxic = 0 AND doc_id % 10 = 0"),
        "doc_id",
        "left_semi",
    )
    long_text = "\n".join(text for (text,) in values(clean, "text"))
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        *[(-3, long_text, None, None, None)] * 2,
    ]
    edge_cases = literal_rows(
        spark,
        edge_cases,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    duplicates = clean.withColumn("doc_id", col("doc_id") + 10**6)
    colliding_columns = dict.fromkeys(
        ["original", "keep", "is_toxic", "tokens", "epoch", "domain", "length"],
        lit("mine"),
    )
    docs = sample.union(edge_cases).union(duplicates).withColumns(colliding_columns)

    *filtered, packed = run_stages(spark, docs, sample_dir).values()
    assert all(
        df.dtypes == docs.dtypes and df.exceptAll(docs).isEmpty() for df in filtered
    )
    all_ids, non_toxic_ids, high_quality_ids, deduplicated_ids, mixed_ids = map(
        ids, (docs, *filtered)
    )
    assert (
        all_ids
        > non_toxic_ids
        > high_quality_ids
        > deduplicated_ids
        > mixed_ids
        == ids(packed)
    )
    misclassified = [
        row
        for row in labels.collect()
        if (row.doc_id in high_quality_ids) != (row.quality == 1 and row.toxic == 0)
    ]
    assert len(misclassified) <= 0.01 * labels.count()
    assert {-1, -2} <= non_toxic_ids - high_quality_ids and max(
        deduplicated_ids
    ) < 10**6
    assert filtered[-1].filter("doc_id = -3").count() == 1


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "columns", "sql"),
    [
        (jobs.formatted_chats, ["conv_id", "copies", "text"], jobs_sql.MAXIMAL_CHATS),
        (
            jobs.archived_pages,
            ["page_id", "payload_bytes", "record_type", "refers_to"],
            jobs_sql.ARCHIVED_PAGES,
        ),
    ],
    ids=["chats", "archives"],
)
def test_job_matches_sql(spark, sample_dir, job, columns, sql):
    assert_matches_sql(job(spark, sample_dir).select(*columns), sql, sample_dir)


def test_nearest_neighbours_job_reaches_90_percent_recall(spark, large_dir):
    ground_truth = set(query_duckdb(large_dir, jobs_sql.TRUE_NEIGHBOURS))
    actual = values(jobs.nearest_neighbours(spark, large_dir), "query_id", "vec_id")
    assert len(actual) == len(ground_truth) and len(
        ground_truth.intersection(actual)
    ) >= 0.9 * len(ground_truth)


def test_remaining_jobs_process_all_input_rows(spark, sample_dir):
    document_jobs = (
        jobs.near_duplicates,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.packed_sequences,
    )
    output_ids = run_all(
        spark, *(lambda job=job: ids(job(spark, sample_dir)) for job in document_jobs)
    )
    assert output_ids == [ids(read_table(spark, sample_dir, "documents"))] * len(
        document_jobs
    )
    articles = jobs.page_articles(spark, sample_dir).filter("n_chars > 0")
    assert articles.count() == read_table(spark, sample_dir, "pages").count()
    tokens_by_domain = dict(
        jobs.mixed_sources(spark, sample_dir).groupBy("domain").sum("tokens").collect()
    )
    assert tokens_by_domain["books"] / sum(tokens_by_domain.values()) == pytest.approx(
        0.25, abs=0.03
    )
