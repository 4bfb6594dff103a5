"""SQL statements of what the queries return, written for DuckDB over the stored
tables (each registered as a view under its table name, session zone UTC).

The tests compare each query's DataFrame with its statement. `{staged}` in a
statement stands for the staging table computed from raw_transactions, and
`{keyed_raw}` for raw rows with their transaction key and business content.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Text of `<name>.sql`, with the staging statement substituted for `{staged}`."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in ("staged_transactions", "keyed_raw"):
        token = "{staged}" if part == "staged_transactions" else "{" + part + "}"
        if token in text:
            text = text.replace(token, (_HERE / f"{part}.sql").read_text())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in ("staged_transactions", "keyed_raw"))
