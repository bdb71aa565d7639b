"""Names and locations of migration targets.

A table ``db.t`` migrates to the table ``db.t_snappy`` stored at ``<dest>/t_snappy``:
the database is not part of the path, so same-named tables of two databases reach
the same location under one destination (callers must check for that).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TARGET_SUFFIX = "_snappy"


def tidy(name: str) -> str:
    """A requested name as the catalog stores it: spaces trimmed, lower case."""
    return name.strip(" ").lower()


def target_table(db: str, table: str) -> str:
    return f"{db}.{table}{TARGET_SUFFIX}"


def target_path(dest: str, table: str) -> str:
    """``dest`` without one trailing ``/``, then ``/<table>_snappy``."""
    base = dest[:-1] if dest.endswith("/") else dest
    return f"{base}/{table}{TARGET_SUFFIX}"


def quote_ident(name: str) -> str:
    """A SQL identifier in backquotes, safe for any name (keywords included)."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(qualified: str) -> str:
    db, _, table = qualified.rpartition(".")
    return f"{quote_ident(db)}.{quote_ident(table)}" if db else quote_ident(table)


def quote_literal(text: str) -> str:
    """A SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ----- the same rules as Spark expressions -----

def tidy_name(c: Column) -> Column:
    return F.lower(F.trim(c))


def strip_one_slash(c: Column) -> Column:
    return F.when(c.endswith("/"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def target_location(dest: Column, table: Column) -> Column:
    return F.concat(strip_one_slash(dest), F.lit("/"), table, F.lit(TARGET_SUFFIX))


def unused_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it (whatever its case)."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name
