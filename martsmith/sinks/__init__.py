"""Writers: tables that replace earlier versions, views, descriptions."""

from martsmith.sinks.tables import (
    describe_relation,
    drop_relation,
    new_namespace,
    publish_view,
    relation_kind,
    with_docs,
    write_table,
)

__all__ = [
    "describe_relation",
    "drop_relation",
    "new_namespace",
    "publish_view",
    "relation_kind",
    "with_docs",
    "write_table",
]
