"""Every query that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from airtrace.plans import hierarchy, traffic
from airtrace.sources import archive
from oracle import assert_same, data_root


def test_byte_series_matches_reference_sql(spark):
    root = data_root("sf0.001")
    assert assert_same(traffic.run_byte_series(spark, root), traffic.BYTE_SERIES_SQL, root) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_read_order_does_not_depend_on_block_size(spark, scale):
    root = data_root(scale)
    seq = archive.with_seq(archive.archive_rows(spark, root), lines_per_block=7).select(
        "site", "record_type", "file_name", "line_no", "suffix", "record_id", "seq")
    assert_same(seq, archive.ARCHIVE_SCAN_SQL, root)
    nest = hierarchy.hierarchy_nest(hierarchy.tree_records(spark, root), lines_per_block=7)
    assert_same(nest, hierarchy.HIERARCHY_NEST_SQL, root)
