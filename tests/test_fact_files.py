"""Tests for the on-disk size of fact table columns."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from fornada.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("name", ["document_num", "order_ref"])
def test_document_number_columns_compress_well(spark, tmp_path, name):
    numbers_df = spark.range(100_000, numPartitions=1).selectExpr(f"id div 5 AS {name}")
    stored_df = Warehouse(spark, str(tmp_path)).replace("lines", numbers_df)
    (file_uri,) = stored_df.inputFiles()
    column_chunk = pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0)
    assert column_chunk.total_compressed_size < 10_000
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(numbers_df)
