"""Readers: declared-type source scans, the CSV seed loader and built relations."""
from martsmith.sources.tables import (
    ADDRESS_SEED,
    SOURCE_TABLES,
    SourceSet,
    cast_source,
    read_model,
    read_source,
    register_sources,
)

__all__ = [
    "ADDRESS_SEED",
    "SOURCE_TABLES",
    "SourceSet",
    "cast_source",
    "read_model",
    "read_source",
    "register_sources",
]
