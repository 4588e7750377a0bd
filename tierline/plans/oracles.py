"""DuckDB SQL stating what each job returns, one ``.sql`` file per job in ``oracle_sql/``.

Each file reads the source tables as views under their own names. Tests run
the SQL in DuckDB and compare it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

ORACLE_DIR = Path(__file__).with_name("oracle_sql")

ORACLE_SQL = {p.stem: p.read_text() for p in sorted(ORACLE_DIR.glob("*.sql"))}
