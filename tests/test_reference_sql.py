"""Every report with reference SQL returns the same rows as that SQL.

Both sides run over the same Parquet tables: the smallest scale, the small
copy whose rows carry nulls, repeats and repeated keys, and the tables the
tests build with one row for each kind of odd input.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from seatplan import queries as q
from seatplan.sqlref import available, reference_sql


def report_function(name: str):
    return getattr(q, f"{name}_query", None) or getattr(q, name, None)


REPORTS = [n for n in available() if report_function(n) is not None]


def test_every_sql_file_names_a_report():
    assert set(REPORTS) == set(available())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, tables_root, folder, name):
    tables = os.path.join(tables_root, folder)
    assert_same(report_function(name)(spark, tables), duck(tables), reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_on_built_rows(spark, built_dir, name):
    assert_same(report_function(name)(spark, built_dir), duck(built_dir), reference_sql(name))
