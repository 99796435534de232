"""Reference SQL for report jobs, run by DuckDB over the same Parquet tables.

Each ``plans/sql/<job>.sql`` states independently what the job of that name returns, written
in the two-leg style (fills, reversals, net) with row-ranking joins, so that it does not share
the Spark plan's design. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

from tallyrx.sources.tables import SCHEMAS


def sql_names() -> list[str]:
    folder = resources.files("tallyrx.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    return resources.files("tallyrx.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_connection(tables_dir: str):
    """An in-process DuckDB connection with one view per table of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
