"""Helpers for quoting, matching and sanitizing column names, including names derived from raw category values."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Characters not allowed in feature names: braces, square brackets, double quotes, commas and colons.
SPECIAL_CHARACTERS = r'[{}\[\]",:]+'


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def filter_names(
    names: Iterable[str], include: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names that contain any substring in `include` and none in `exclude`."""
    return [
        name
        for name in names
        if any(part in name for part in include)
        and not any(part in name for part in exclude)
    ]


def clean_name(name: str) -> str:
    """Replace each run of special characters with a single underscore."""
    return re.sub(SPECIAL_CHARACTERS, "_", name)


def clean_name_column(column: Column) -> Column:
    """Apply the equivalent of `clean_name` to the values of a string column."""
    return regexp_replace(column, SPECIAL_CHARACTERS, "_")


def name_key(name: str) -> str:
    """Return the normalized, case-insensitive key used to compare feature names."""
    return clean_name(name).casefold()


def exclude_dropped_names(names: Iterable[str], drop_list: Iterable[str]) -> list[str]:
    """Return the names not in `drop_list`, compared after normalizing case and special characters."""
    dropped_keys = set(map(name_key, drop_list))
    return [name for name in names if name_key(name) not in dropped_keys]


def make_unique_feature_names(
    raw_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Sanitize the names, adding a numeric suffix to any that collides with an earlier name or one in `taken`.

    Spark resolves columns case-insensitively, so `Retired` and `retired` become `Retired` and `retired__2`.
    """
    used_keys = {name_key(name) for name in taken}
    names = []
    for base_name in map(clean_name, raw_names):
        name, suffix = base_name, 1
        while name_key(name) in used_keys:
            suffix += 1
            name = f"{base_name}__{suffix}"
        used_keys.add(name_key(name))
        names.append(name)
    return names
