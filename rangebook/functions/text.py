"""Column expressions for names and other strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")


def normalize_name(column: str) -> Column:
    """Trim and lowercase a name. Comparisons remain accent-sensitive."""
    return F.lower(F.trim(column))


def is_one_of(column: str, allowed_values: Iterable[str]) -> str:
    """Return a SQL predicate: the column exactly matches one of the model's allowed values."""
    return f"{column} IN ({', '.join(repr(value) for value in allowed_values)})"
