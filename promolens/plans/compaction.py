"""Compact a directory tree of small text files into a table that is cheap to scan."""

from promolens.sources.creatives import scan_creative_folder
from promolens.sources.store import Store

CREATIVES_TABLE = "creatives"


def compact_creatives(store: Store, folder: str, delete_cr: bool = False) -> None:
    """Compact the normalized e-mail texts under ``folder`` into a few well-sized Parquet files."""
    store.save(
        {
            CREATIVES_TABLE: scan_creative_folder(store.spark, folder, delete_cr).hint(
                "rebalance"
            )
        }
    )
