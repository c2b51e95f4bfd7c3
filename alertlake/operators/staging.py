"""Staging models: raw alerts and the city dimension renamed and typed.

Each model is a list of (name, SQL expression) pairs and an optional filter,
so the same definition builds a DataFrame and the SQL of a published view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..config import EXCLUDED_CATEGORIES, TZ
from ..functions import col, ident
from ..functions.clock import local_to_instant
from ..functions.text import parse_latitude, parse_longitude


def category_filter(excluded=EXCLUDED_CATEGORIES) -> str:
    """Keeps rows whose category is known and not excluded (NULL is dropped)."""
    codes = ", ".join(str(int(c)) for c in excluded)
    return f"(category IS NOT NULL AND category NOT IN ({codes}))" if codes else "category IS NOT NULL"


def stg_alarms_columns(tz: str = TZ) -> list[tuple[str, str]]:
    return [
        ("alarm_id", "rid"),
        ("city", "data"),
        ("alerted_at", local_to_instant("alertDate", tz)),
        ("category", "category"),
        ("category_desc", "category_desc"),
        ("matrix_id", "matrix_id"),
        ("ingested_at", "ingested_at"),
    ]


def stg_cities_columns() -> list[tuple[str, str]]:
    return [
        ("city_id", "cityId"),
        ("name", "name"),
        ("population", "population"),
        ("latitude", parse_latitude("location")),
        ("longitude", parse_longitude("location")),
        ("created_at", "createdAt"),
        ("updated_at", "updatedAt"),
    ]


def model_sql(columns: list[tuple[str, str]], source: str, where: str | None = None) -> str:
    """SELECT text of a model over a named source relation."""
    body = ",\n  ".join(f"{e} AS {ident(n)}" for n, e in columns)
    return f"SELECT\n  {body}\nFROM {source}" + (f"\nWHERE {where}" if where else "")


def project(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return df.select([col(e).alias(n) for n, e in columns])


def exclude_categories(raw: DataFrame, excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """Raw rows of kept categories, all columns, repeats kept."""
    return raw.where(col(category_filter(excluded)))


def stg_alarms(raw: DataFrame, tz: str = TZ, excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """Staged alerts: renamed keys, the local clock text read as an instant."""
    return project(exclude_categories(raw, excluded), stg_alarms_columns(tz))


def stg_cities(cities: DataFrame) -> DataFrame:
    """Staged cities: snake-case names and parsed coordinates."""
    return project(cities, stg_cities_columns())
