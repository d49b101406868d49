"""Tests for the corpus pipeline stages on synthetic documents and empty input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from terracut.llm.queries import deduplicated_lines
from terracut.operators.joins import MAX_BROADCAST_SETTING
from terracut.session import session_settings
from terracut.sources.tables import read_table

# The last four names collide with columns that the pipeline stages create internally.
EXTRA_COLUMNS = ("lang", "score", "copy", "lines_removed", "original")
DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(EXTRA_COLUMNS, pa.string())
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_corpus(data_dir, texts, labels):
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][doc_id % 3],
            "n_chars": len(text or ""),
        }
        | dict.fromkeys(EXTRA_COLUMNS, "extra")
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABELS),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture
def as_at_scale(spark):
    """Force shuffle joins to simulate lookup tables that exceed the broadcast threshold."""
    with session_settings(
        spark,
        {MAX_BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def test_deduplicated_lines_returns_every_document(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, {1: "one\ntwo", 2: "Two!\nthree", 3: "one", 4: None}, {}
    )
    expected = [(1, "one\ntwo", 0), (2, "three", 1), (3, "", 1), (4, None, 0)]
    assert sorted(deduplicated_lines(spark, data_dir).collect()) == expected
