"""Reading the raw sources and publishing or reading curated tables per owner."""

from reelgrid.sources.catalog import (
    current_owner,
    owner_prefix,
    product_table,
    publish,
    publish_product,
    read_product,
    shared_dir,
    workspace_database,
)
from reelgrid.sources.tables import Sources, read_source, read_sources

__all__ = [
    "Sources",
    "current_owner",
    "owner_prefix",
    "product_table",
    "publish",
    "publish_product",
    "read_product",
    "read_source",
    "read_sources",
    "shared_dir",
    "workspace_database",
]
