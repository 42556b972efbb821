"""Reference SQL queries for validating report results with DuckDB.

Each report's query is stored next to its module as ``<report name>.sql``. It is written for
clarity rather than scale, and shares no code with the Spark implementation.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_FEEDS_SQL_PATH = Path(__file__).parent / "feeds" / "feeds.sql"


def spec_path(report: Callable) -> Path:
    """Return the path of a report's reference SQL file, which may not exist."""
    return Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")


def with_feeds(query: str) -> str:
    """Prepend the feed CTEs to a query. The line tables must be registered as views."""
    return f"WITH\n{_FEEDS_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def spec_sql(report: Callable) -> str:
    """Return the full reference query for a report run with its default arguments."""
    return with_feeds(spec_path(report).read_text(encoding="utf-8"))
