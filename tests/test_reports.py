"""Test reports against their SQL specs and on empty input tables."""

from pathlib import Path

import pytest

from dwellmap import catalog
from dwellmap.specs import spec_path, spec_sql
from tests.support.results import assert_matches_sql, submit_reports

REPORTS = catalog.reports()
REPORTS_WITH_SPECS = [
    name for name, report in REPORTS.items() if spec_path(report).exists()
]
REPORT_DOC_LINES = (
    (Path(__file__).parents[1] / "docs" / "reports.md")
    .read_text(encoding="utf-8")
    .splitlines()
)


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    yield from submit_reports(request, REPORTS, spark, tables_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from submit_reports(request, REPORTS, spark, empty_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SPECS)
def test_report_matches_sql_spec(results, tables_dir, name):
    assert_matches_sql(results[name].result(), tables_dir, spec_sql(REPORTS[name]))


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_empty_for_empty_input(empty_results, name):
    assert empty_results[name].result().num_rows == 0


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_documented_with_its_columns(empty_results, name):
    (entry,) = [
        line for line in REPORT_DOC_LINES if f"[`{name.replace('_', '-')}`]" in line
    ]
    assert f"| {', '.join(empty_results[name].result().column_names)} |" in entry
