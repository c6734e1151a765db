"""Reference SQL, in DuckDB's dialect, for each query with an exact result.

Each statement is stored in an ``sql`` directory next to the code and named after its query. The
statements favour readability over performance, and the tests validate the Spark jobs against them.
"""

from importlib import resources

_PACKAGES = ("feeds", "plans", "jobs", "streaming")


def with_record_ctes(sql: str) -> str:
    """Prepend the CTEs from ``feeds/records.sql`` so ``sql`` depends only on the raw tables."""
    ctes_file = resources.files(__package__) / "feeds" / "records.sql"
    return f"{ctes_file.read_text(encoding='utf-8')}SELECT * FROM (\n{sql})"


def sql_definitions() -> dict[str, str]:
    """Map each query name to self-contained SQL that reads views named after the raw tables."""
    return {
        file.name.removesuffix(".sql"): with_record_ctes(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in sorted(
            (resources.files(__package__) / package / "sql").iterdir(), key=str
        )
    }
