"""Tests for the crawler: table registration, schema evolution, and reporting of conflicts and missing data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from terracut.model import DatasetError
from terracut.plans.release.crawl import crawl
from terracut.session import session_settings
from terracut.sources.schemas import SchemaMerge, discover_schemas
from tests.support.compare import assert_same_rows
from tests.support.files import get_file_mtimes


@pytest.fixture
def prefix(tmp_path):
    return tmp_path / "published data"


@pytest.fixture
def put(prefix):
    def write_parquet(path: str, **columns):
        (prefix / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), prefix / path)

    return write_parquet


@pytest.fixture
def findings(spark, prefix, warehouse):
    def run_crawl(path=prefix):
        results = crawl(spark, path, warehouse.database.name)
        return {
            result.table_name: (result.status, *result.fields) for result in results
        }

    return run_crawl


def test_registers_parquet_files_and_directories_once(
    spark, prefix, put, findings, warehouse
):
    put("One-File.parquet", a=[1])
    put("folder/part.parquet", b=["x"])
    put("_hidden/part.parquet", c=[1])
    (prefix / "docs").mkdir()
    for non_parquet_file in ("notes.txt", "folder/notes.txt", "docs/notes.txt"):
        (prefix / non_parquet_file).write_text("not data")
    warehouse.replace("raw_loaded", spark.range(2))

    assert findings() == {"raw_folder": ("created",), "raw_one_file": ("created",)}
    assert findings() == {"raw_folder": ("unchanged",), "raw_one_file": ("unchanged",)}
    assert [
        warehouse.table(name).count()
        for name in ("raw_folder", "raw_one_file", "raw_loaded")
    ] == [1, 1, 2]


def test_adds_new_columns_and_nested_fields_in_place(
    spark, prefix, put, findings, warehouse
):
    put("t/old.parquet", gone=[1], n=[{"p": 1}], items=[[{"p": 1}]])
    findings()
    spark.sql(
        f"ALTER TABLE {warehouse.database.identifier('raw_t')} SET TBLPROPERTIES ('team' = 'maps')"
    )
    put("t/new.parquet", n=[{"q": 2, "p": 2}], items=[[{"q": 2}]], b=["x"])
    mtimes_before = get_file_mtimes(prefix)

    assert findings() == {"raw_t": ("updated", "b", "items.q", "n.q")}
    old, new = {"p": 1, "q": None}, {"p": 2, "q": 2}
    assert_same_rows(
        warehouse.table("raw_t"),
        [(1, old, [old], None), (None, new, [{"p": None, "q": 2}], "x")],
    )
    assert warehouse.database.describe("raw_t")["table_properties"] == {"team": "maps"}
    assert get_file_mtimes(prefix) == mtimes_before


def test_reports_schema_conflict_without_altering_table(put, findings, warehouse):
    put("t/old.parquet", a=pa.array([1], pa.int32()), n=[{"p": 1}])
    findings()
    put("t/new.parquet", a=[1], extra=[1])
    put("t/newer.parquet", a=[2])
    put("t/newest.parquet", n=[{"p": "text"}])

    assert findings() == {"raw_t": ("conflict", "a", "n.p")}
    assert warehouse.table("raw_t").dtypes == [("a", "int"), ("n", "struct<p:bigint>")]


def test_logs_missing_data_without_dropping_table(
    prefix, put, findings, warehouse, tmp_path, caplog
):
    put("t/part.parquet", a=[1])
    findings()
    (prefix / "t/part.parquet").unlink()

    assert findings() == {"raw_t": ("vanished",)}
    assert warehouse.database.has_table("raw_t") and "vanished" in caplog.text
    assert findings(tmp_path / "another prefix") == {}


def test_discovers_partitions_and_preserves_values_as_strings(put, findings, warehouse):
    put("t/tag=1.10/zone=007/part.parquet", a=[1])
    findings()
    put("t/tag=1.2/zone=8/part.parquet", b=["x"])

    assert findings() == {"raw_t": ("updated", "b")}
    assert_same_rows(
        warehouse.table("raw_t"), [(1, None, "1.10", "007"), (None, "x", "1.2", "8")]
    )


def test_includes_files_in_non_partition_subdirectories(put, findings, warehouse):
    put("t/2025/01/part.parquet", a=[1])
    put("t/2025/02/part.parquet", a=[2])
    findings()
    assert_same_rows(warehouse.table("raw_t"), [(1,), (2,)])


def test_rejects_table_name_collision(put, findings):
    put("a-b.parquet", a=[1])
    put("a_b.parquet", a=[2])
    with pytest.raises(DatasetError, match="could not crawl a_b.parquet"):
        findings()


def test_schema_merge_reports_only_outermost_added_fields():
    schemas = map(
        StructType.fromDDL,
        ["A int, n struct<p: int>", "n struct<q: int>, m map<string, struct<y: int>>"],
    )
    merge = SchemaMerge(
        StructType.fromDDL("a int, m map<string, struct<x: int>>")
    ).include(schemas)
    assert (merge.added, merge.conflicts) == ({"n", "m.y"}, set())
    assert (
        merge.schema.simpleString()
        == "struct<a:int,m:map<string,struct<x:int,y:int>>,n:struct<p:int,q:int>>"
    )


@pytest.mark.parametrize("only_spark_can_open", [False, True])
def test_discovers_distinct_schemas_across_interleaved_files(
    spark, prefix, put, only_spark_can_open
):
    for i in range(12):
        put(f"mixed/{i:02}.parquet", value=[i if i % 2 else "text"])
    viewfs_conf = {"fs.viewfs.mounttable.crawled.link./data": prefix.parent.as_uri()}
    base_path = (
        f"viewfs://crawled/data/{prefix.name}" if only_spark_can_open else prefix
    )
    with session_settings(spark, viewfs_conf):
        schemas = discover_schemas(spark, f"{base_path}/mixed")
    assert [schema.simpleString() for schema in schemas] == [
        "struct<value:string>",
        "struct<value:bigint>",
    ]
