from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tablework.errors import (
    RowCountMismatchError,
    DuplicateKeyError,
    SchemaMismatchError,
)
from tablework.functions.measures import build_sum_query
from tablework.functions.text import fold_key
from tablework.operators.columns import (
    fill_numeric_nulls,
    rename_columns,
    set_constants,
)
from tablework.sinks.copies import copy_into
from tablework.sinks.tables import COMPACTION_PARTS, Batch
from tablework.sinks.versions import get_current_version, publish_version
from tablework.sources.databases import (
    CatalogDatabase,
    FolderDatabase,
    NamedQuery,
    run_federated_query,
)
from tablework.workspace import Scratch, get_shared_folder, stage
from tests.support import assert_rows_equal


def test_append_matches_columns_by_name_and_rejects_extra_columns(table, frame):
    target = table()
    target.append(frame("a int, b string", [(1, "x")]))
    target.append(frame("b string", [("y",)]))
    with pytest.raises(SchemaMismatchError, match="c, d"):
        target.append(frame("d int, a int, c int", [(1, 2, 3)]))
    assert_rows_equal(target.read(), [(1, "x"), (None, "y")])


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_preserves_existing_rows(spark, table, write):
    target = table().create(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        getattr(target, write)(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert_rows_equal(target.read(), [(0,), (1,)])
    [orphaned_folder] = target.unused_folders()
    assert not any(orphaned_folder in path for path in target.read().inputFiles())


def test_write_with_row_count_mismatch_is_not_published(spark, table):
    with pytest.raises(RowCountMismatchError):
        table().replace(spark.range(3), expected_rows=4)
    assert not table().exists()


def test_batch_append_is_idempotent_per_writer(spark, table):
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ]:
        table().append(spark.range(1), batch)
    assert table().read().count() == 3


def test_replace_partitions_overwrites_only_affected_partitions(table, frame):
    target = table()
    target.replace_partitions(
        frame("p string, v int", [("a", 1), ("b/c=d", 2), ("e", 3)]), "p"
    )
    target.replace_partitions(frame("p string, v int", [("a", 9)]), "p", covers=["e"])
    assert target.partitions() == {"a", "b/c=d", "e"}
    assert_rows_equal(target.read(), [("a", 9), ("b/c=d", 2)])
    assert_rows_equal(target.read(["b/c=d", "e", "unknown"]), [("b/c=d", 2)])
    with pytest.raises(SchemaMismatchError, match="partitioned by p"):
        target.replace_partitions(target.read(), "v")


def test_concurrent_publish_fails_for_second_writer(spark, tmp_path):
    base_version = get_current_version(spark, str(tmp_path))
    publish_version(spark, str(tmp_path), base_version, {"by": "first"})
    with pytest.raises(FileExistsError):
        publish_version(spark, str(tmp_path), base_version, {"by": "second"})
    assert get_current_version(spark, str(tmp_path)) == (1, {"by": "first"})


def test_stage_writes_to_the_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_a_shared_folder(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


@pytest.fixture
def database(spark, tmp_path, frame):
    frame("id int, name string", [(1, "a"), (2, "' OR 1=1 --")]).write.parquet(
        str(tmp_path / "people.parquet")
    )
    database = FolderDatabase(spark, str(tmp_path))
    database.table("pets").append(frame("id int", [(1,)]))
    (tmp_path / "unfinished").mkdir()
    return database


def test_folder_database_lists_parquet_and_versioned_tables(database):
    assert list(database) == ["people", "pets"]
    with pytest.raises(KeyError):
        database["unfinished"]


def test_plain_parquet_table_is_copied_on_write(spark, database, frame):
    database.writable("people").append(frame("id int", [(3,)]))
    assert database["people"].count() == 3
    assert spark.read.parquet(f"{database.folder}/people.parquet").count() == 2


def test_query_parameters_are_bound_as_literals_and_required(database):
    sql = (
        "WITH named AS (SELECT * FROM people) SELECT id FROM named WHERE name = :name; "
    )
    assert_rows_equal(database.query(sql, {"name": "' OR 1=1 --"}), [(2,)])
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        database.query(sql)


def test_query_preserves_sort_order_and_existing_temp_views(spark, database):
    spark.range(5).createOrReplaceTempView("people")
    assert [
        row.id
        for row in database.query(
            "SELECT id FROM people ORDER BY id DESC -- newest"
        ).collect()
    ] == [2, 1]
    assert spark.table("people").count() == 5
    spark.catalog.dropTempView("people")


def test_duplicate_source_name_overrides_earlier_source(spark, database):
    sources = [
        NamedQuery("x", database, "not even SQL"),
        NamedQuery("x", database, "SELECT id + 1 AS id FROM pets"),
    ]
    assert_rows_equal(run_federated_query(spark, sources, "SELECT * FROM x"), [(2,)])


def test_catalog_exposes_tables_and_declared_widths(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/shop'")
    spark.sql(
        "CREATE TABLE shop.notes (id int, title varchar(10), body string) USING parquet"
    )
    catalog = CatalogDatabase(spark, "shop")
    assert list(catalog) == ["notes"] and catalog["notes"].count() == 0
    assert_rows_equal(catalog.declared_widths(), [("notes", "title", 30)])


def test_set_constants_preserves_column_types(as_if_large, frame):
    df = frame(
        "n int, price decimal(5,2), at timestamp_ntz, day date, note string",
        [{"note": "x"}],
    )
    values = {
        "n": 1,
        "price": Decimal("1.5"),
        "at": datetime(2018, 3, 11, 2, 30),
        "day": date(2018, 1, 1),
        "note": None,
    }
    updated_df = set_constants(df, values)
    assert updated_df.dtypes == df.dtypes
    assert_rows_equal(updated_df, [values.values()])


@pytest.mark.parametrize(
    "values",
    [
        {"other": 1},
        {"n": "1"},
        {"n": 2**31},
        {"n": True},
        {"price": Decimal("1.005")},
        {"price": 1000},
    ],
)
def test_set_constants_rejects_values_incompatible_with_schema(frame, values):
    with pytest.raises(SchemaMismatchError):
        set_constants(frame("n int, price decimal(5,2)", []), values)


def test_fill_numeric_nulls_skips_string_and_preserved_columns(frame):
    df = frame("a int, b int, `c.d` decimal(4,2), note string", [{}])
    assert_rows_equal(
        fill_numeric_nulls(df, keep={"a": "a", "b": "b_raw"}),
        [(None, 0, 0, None, None)],
    )
    with pytest.raises(SchemaMismatchError, match="2 labels"):
        rename_columns(df, ["x", "y"])


def test_small_appends_are_compacted_without_rewriting_base_files(spark, table):
    counters = table().create_merging(
        spark.range(50_000).selectExpr("id", "1L AS n"), build_sum_query(["id"], ["n"])
    )
    base_files = set(counters.read().inputFiles())
    for batch_id in range(COMPACTION_PARTS + 3):
        counters.append(
            spark.range(1).selectExpr("id", "2L AS n"), Batch("writer", batch_id)
        )
    assert len(counters.partitions()) < COMPACTION_PARTS and base_files < set(
        counters.read().inputFiles()
    )
    assert_rows_equal(
        table().read().groupBy("n").count(),
        [(1, 49_999), (1 + 2 * (COMPACTION_PARTS + 3), 1)],
    )


def test_collation_applies_to_every_copy_mode(frame, table):
    schema = "code string, n int"
    initial_rows = [("Ab", 0)]
    source = frame(
        schema, [("aB  ", 1), (" ab", 2), ("É", 3), ("é ", 4), ("é", 5), (None, 6)]
    )

    def run_copy(name, **options):
        return copy_into(
            table(name).create(frame(schema, initial_rows)), source, "code", **options
        ).drop("outcome")

    new_rows = [(" ab", 2), ("É", 3), (None, 6)]
    assert run_copy("exact").count() == 7
    assert_rows_equal(
        run_copy("ignore", ignore=True, order_by="n", collation=fold_key),
        [("Ab", 0), ("é ", 4), *new_rows],
    )
    assert_rows_equal(
        run_copy("upsert", update_columns="n", order_by="n", collation=fold_key),
        [("Ab", 1), ("é ", 5), *new_rows],
    )
    with pytest.raises(DuplicateKeyError, match="3 source rows"):
        run_copy("insert", collation=fold_key)


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        path = Path(scratch.stage(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()
