"""JDBC reads validate their split options before touching a database."""

from __future__ import annotations

import pytest

from tickwatch.sources.jdbc import scan_jdbc_table


def test_partition_column_needs_bounds_and_count(spark):
    with pytest.raises(ValueError, match="bounds"):
        scan_jdbc_table(spark, "jdbc:none://nowhere", "bars", partition_column="index", lower_bound=0)
    with pytest.raises(ValueError, match="partition count"):
        scan_jdbc_table(
            spark, "jdbc:none://nowhere", "bars", partition_column="index", lower_bound=0, upper_bound=9
        )
