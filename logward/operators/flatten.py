"""Flattening the open ``event_data`` map and the shipper struct."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_case(key: str) -> str:
    """``SubjectLogonId`` -> ``subject_logon_id``; ``c-ip`` -> ``c_ip``."""
    s = re.sub(r"[^0-9A-Za-z]+", "_", key)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    return s.strip("_").lower()


def event_field(event_data: Column, key: str) -> Column:
    """Value of ``key`` in the map; null if the key or the whole map is absent."""
    return F.try_element_at(event_data, F.lit(key))


def flatten_event_data(df: DataFrame, keys: list[str], event_data: str = "event_data",
                       prefix: str = "ed_", names: dict[str, str] | None = None) -> DataFrame:
    """Turn chosen keys of the map into columns, values unchanged.

    Column names are ``prefix`` + snake case of the key unless ``names``
    maps a key to its own column name.  Spark column names are
    case-insensitive, so keys that differ only in case need explicit names.
    """
    names = names or {}
    cols = [event_field(F.col(event_data), k).alias(names.get(k, prefix + snake_case(k)))
            for k in keys]
    return df.select("*", *cols)


def blank_placeholders(event_data: Column) -> Column:
    """Map with each value of exactly ``-`` replaced by ``''``."""
    return F.transform_values(event_data, lambda _k, v: F.when(v == "-", F.lit("")).otherwise(v))


def flatten_beat(df: DataFrame, beat: str = "beat", drop: tuple[str, ...] = ()) -> DataFrame:
    """Promote the shipper's ``name``, ``hostname`` and ``version`` as ``beat_*``."""
    fields = [f for f in ("name", "hostname", "version") if f not in drop]
    return df.select("*", *[F.col(beat).getField(f).alias(f"beat_{f}") for f in fields])


def fill_missing(df: DataFrame, value, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls by ``value`` in columns of the matching type."""
    return df.na.fill(value, subset=columns) if columns else df.na.fill(value)


def project_columns(df: DataFrame, keep: list[str] | None = None,
                    drop: tuple[str, ...] = ()) -> DataFrame:
    """Keep the named columns that exist (in the given order), then drop others.

    Names that are absent are skipped rather than raising, so one column
    list serves documents whose optional fields vary.
    """
    present = set(df.columns)
    out = df.select(*[c for c in keep if c in present]) if keep is not None else df
    return out.drop(*[c for c in drop if c in out.columns])


def trailing_columns(df: DataFrame, lead: list[str], n: int = 27) -> DataFrame:
    """Lead columns plus the last ``n`` other columns by position."""
    rest = [c for c in df.columns if c not in lead]
    return df.select(*lead, *rest[-n:] if n else [])
