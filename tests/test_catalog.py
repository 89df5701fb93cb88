"""Reading tables by qualified and bare names, namespace switching and its restoration."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from meterline.plans import catalog_jobs
from meterline.plans.preview_job import parse_args, preview_job
from meterline.sources import catalog as cat


@pytest.fixture()
def two_schemas(spark, tmp_dir):
    """Schemas ``cat_a`` and ``cat_b`` each holding a different table ``t``."""
    for schema, value in (("cat_a", 1), ("cat_b", 2)):
        cat.ensure_schema(spark, "spark_catalog", schema, f"{tmp_dir}/{schema}.db")
        path = f"{tmp_dir}/{schema}_t"
        spark.createDataFrame([(value,)], "v int").write.parquet(path)
        cat.register_parquet_table(spark, f"spark_catalog.{schema}.t", path)
    yield
    for schema in ("cat_a", "cat_b"):
        spark.sql(f"DROP SCHEMA IF EXISTS spark_catalog.{schema} CASCADE")


def test_bare_name_reads_current_schema_and_qualified_name_ignores_it(spark, two_schemas):
    with cat.use_namespace(spark, "spark_catalog", "cat_b"):
        assert cat.table_scan(spark, "t").collect()[0].v == 2
        assert cat.table_scan(spark, "spark_catalog.cat_a.t").collect()[0].v == 1


def test_scoped_read_restores_namespace_and_stays_bound(spark, two_schemas):
    before = cat.current_namespace(spark)
    df = cat.scoped_table_read(spark, "spark_catalog", "cat_a", "t")
    assert cat.current_namespace(spark) == before
    assert df.collect()[0].v == 1


@pytest.mark.parametrize("schema,table", [("cat_missing", "t"), ("cat_a", "missing_table")])
def test_failed_scoped_read_leaves_namespace_unchanged(spark, two_schemas, schema, table):
    before = cat.current_namespace(spark)
    with pytest.raises(AnalysisException):
        cat.scoped_table_read(spark, "spark_catalog", schema, table)
    assert cat.current_namespace(spark) == before


def test_unknown_catalog_fails_and_restores(spark):
    before = cat.current_namespace(spark)
    with pytest.raises(Exception):
        cat.scoped_table_read(spark, "no_such_catalog", "default", "t")
    assert cat.current_namespace(spark) == before


@pytest.mark.parametrize("bad", ["a`b", "`", ""])
def test_backtick_or_empty_name_rejected_before_sql(spark, bad):
    before = cat.current_namespace(spark)
    with pytest.raises(ValueError):
        cat.scoped_table_read(spark, "spark_catalog", bad, "t")
    with pytest.raises(ValueError):
        cat.scoped_table_read(spark, bad, "default", "t")
    assert cat.current_namespace(spark) == before


def test_schema_name_with_space_or_dot_is_one_name(spark, tmp_dir):
    """Schema ``a`` exists, so ``a.b`` would find it if the dot split the name."""
    cat.ensure_schema(spark, "spark_catalog", "a", f"{tmp_dir}/a.db")
    try:
        assert catalog_jobs.set_schema_outcome(spark, "spark_catalog", "a") == "set"
        assert catalog_jobs.set_schema_outcome(spark, "spark_catalog", "a.b") == "not_found"
        assert catalog_jobs.set_schema_outcome(spark, "spark_catalog", "Trips DB") == "not_found"
        assert catalog_jobs.set_schema_outcome(spark, "spark_catalog", "x`y") == "rejected"
    finally:
        spark.sql("DROP SCHEMA spark_catalog.a")


def test_identifier_quoting_job(spark, odd_dir):
    got = {r.name: r.outcome for r in catalog_jobs.identifier_quoting_check(spark, odd_dir).collect()}
    assert got == {"trips_db": "set", "Trips DB": "not_found", "a.b": "not_found", "x`y": "rejected"}


def test_register_tables_is_repeatable(spark, odd_dir):
    first = {r.table_name: r.row_count for r in catalog_jobs.register_tables(spark, odd_dir).collect()}
    second = {r.table_name: r.row_count for r in catalog_jobs.register_tables(spark, odd_dir).collect()}
    assert first == second
    assert first["taxi_zones"] == 263


def test_schema_names_differ_for_different_folders():
    assert cat.safe_schema_name("/x/sf0.01") != cat.safe_schema_name("/y/sf0.01")
    name = cat.safe_schema_name("/root/data/sf0.01")
    assert name.replace("_", "").isalnum() and name == name.lower()


def test_describe_lists_columns_in_order(spark, odd_dir):
    rows = catalog_jobs.table_describe(spark, odd_dir).collect()
    assert [r.column_name for r in rows][:3] == ["trip_id", "vendor_code", "pickup_ts"]
    assert rows[2].data_type == "timestamp_ntz"
    assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))


def test_listing_shows_registered_tables(spark, odd_dir):
    names = sorted(r.table_name for r in catalog_jobs.schema_table_listing(spark, odd_dir).collect())
    assert names == ["fixture_files", "taxi_zones", "trips"]


def test_preview_job_reads_qualified_table_from_another_schema(spark, two_schemas):
    rows = preview_job(spark, "spark_catalog", "cat_b", "spark_catalog.cat_a.t", n=5, show=False).collect()
    assert [r.v for r in rows] == [1]


def test_preview_job_requires_catalog_and_schema():
    with pytest.raises(SystemExit):
        parse_args(["--schema", "s", "--table", "t"])
    with pytest.raises(SystemExit):
        parse_args(["--catalog", "c", "--table", "t"])
    args = parse_args(["--catalog", "c", "--schema", "s", "--table", "c.s.t"])
    assert (args.catalog, args.schema, args.rows) == ("c", "s", 5)


def test_namespace_restore_job(spark, odd_dir):
    rows = catalog_jobs.namespace_restore_on_error(spark, odd_dir).collect()
    assert [(r.status, r.restored) for r in rows] == [
        ("schema_not_found", True),
        ("table_not_found", True),
        ("ok", True),
    ]
