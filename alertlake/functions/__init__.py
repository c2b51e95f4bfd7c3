"""Column expressions of the engine.

Each builder returns Spark SQL expression text, so one definition serves
both DataFrame code (through ``col``) and the SQL of published views.
All of them are built-in Spark functions and stay inside whole-stage codegen.
"""

from pyspark.sql import Column, functions as F


def quote(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(sql: str) -> Column:
    """The Column of an expression built here."""
    return F.expr(sql)
