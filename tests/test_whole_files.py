"""Tests for whole-file readers, which load each file's content into a single row."""

import pytest
from pyspark.errors import PySparkException

from rooftally.session import MAX_WHOLE_FILE_BYTES_KEY
from rooftally.sources.boundaries import read_boundary_documents
from rooftally.sources.csv_documents import read_documents


@pytest.fixture
def ten_byte_limit(spark):
    spark.conf.set(MAX_WHOLE_FILE_BYTES_KEY, "10")
    yield
    spark.conf.unset(MAX_WHOLE_FILE_BYTES_KEY)


@pytest.mark.parametrize("read", [read_documents, read_boundary_documents])
def test_oversized_file_raises_error_with_file_name(
    spark, tmp_path, ten_byte_limit, read
):
    (tmp_path / "fits.csv").write_text("x" * 10)
    assert [row.content for row in read(spark, str(tmp_path)).collect()] == ["x" * 10]
    (tmp_path / "large.csv").write_text("x" * 11)
    with pytest.raises(PySparkException, match="large.csv has 11 bytes"):
        read(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="large.csv has 11 bytes"):
        read(spark, str(tmp_path)).rdd.getNumPartitions()
