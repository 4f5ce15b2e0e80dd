"""End-to-end tests that run the jobs on a sample corpus with production parameters."""

import hashlib
import zlib

import duckdb
import pytest

from shopmart import cli, sql_definitions
from shopmart.llm import jobs
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.execute(
            f"create view {name} as select * from '{folder}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.substring_dedup, "substring_dedup"),
        (jobs.minhash_dedup, "near_duplicate_groups"),
    ],
)
def test_deduplication_matches_reference_sql(spark, folder, tables, job, definition):
    result = job(spark, folder)
    expected = tables.sql(sql_definitions.compile_definition(definition))
    assert result.columns == expected.columns
    assert_rows_equal(result.collect(), expected.fetchall())


def test_pii_digest_covers_high_confidence_spans(spark, folder, tmp_path):
    cli.main(
        ["personal_data_spans", folder, "--save", f"{tmp_path}/spans"],
        cli.discover_jobs(jobs),
    )
    result = spark.read.parquet(f"{tmp_path}/spans").collect()
    pii_types = ("email", "ip", "card", "phone")
    for row in result:
        base_spans = ",".join(
            span for span in row.spans.split(",") if span.startswith(pii_types)
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert [row[f"n_{t}"] for t in pii_types] == [
            base_spans.count(t) for t in pii_types
        ]
    assert 0 < sum(bool(row.spans) for row in result) < len(result) / 10


def test_language_models_are_fit_only_on_the_training_fold(spark, folder):
    scores = jobs.language_model_scores(spark, folder).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores.doc_id
    ]
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert train.bits_per_byte.median() < held_out.bits_per_byte.median() < 2.5


def test_source_mix_is_within_tolerance_of_targets(spark, folder):
    mix = jobs.source_mix(spark, folder).toPandas()
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_resampling_agrees_with_quality_labels(spark, folder, tables):
    tables.register("drawn", jobs.quality_resampling(spark, folder).toArrow())
    query = "select quality, avg(kept::int) from drawn join labels using (doc_id) group by all"
    keep_rates = dict(tables.sql(query).fetchall())
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_site_line_dedup_removes_boilerplate_and_preserves_content(
    spark, folder, tables
):
    pages = jobs.site_line_dedup(spark, folder).toPandas()
    num_pages, num_chars = tables.sql(
        "select count(*), sum(length(html)) from pages"
    ).fetchall()[0]
    assert len(pages) == num_pages and pages.n_dropped.sum() > 0
    assert pages.text.str.len().sum() > 0.7 * num_chars


def test_embedding_jobs_return_results_for_every_query_id(spark, folder):
    ids = [row.vec_id for row in jobs.embedding_dedup(spark, folder).collect()]
    result = jobs.nearest_neighbours(spark, folder).select("query_id", "rank").collect()
    assert sorted(result) == [
        (n, rank) for n in sorted(ids) if n % 50 == 0 for rank in range(1, 6)
    ]
