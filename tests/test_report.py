"""The one-run report equals the reports computed one by one."""

import pytest

from compare import assert_same_rows
from cohortlens.plans import report, study
from cohortlens.session import fresh_folder


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_report_tables_match_single_reports(spark, data_dir, name):
    folder = str(data_dir / name)
    bases = report.build_bases(spark, folder, fresh_folder(spark, "report-test"))
    tables = report.report_tables(spark, folder, bases)
    assert len(tables) >= 30
    for table, df in tables.items():
        expected = getattr(study, table)(spark, folder)
        got = df.select(*expected.columns)
        assert_same_rows(expected.toPandas(), got.toPandas(), table)


def test_write_report_index(spark, data_dir):
    index = report.cohort_comparison_report(spark, str(data_dir / "sf0.001"))
    rows = {r.table: r.rows for r in index.collect()}
    assert rows["cohort_totals"] == 4 and rows["hourly_profile"] > 0
