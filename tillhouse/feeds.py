"""The four raw feeds and their identifiers in the seller API and the archive."""

from dataclasses import dataclass

SOURCE_SYSTEM = "amazon_sp_api"


@dataclass(frozen=True)
class Feed:
    name: str
    report_type: str
    title: str

    @property
    def prefix(self) -> str:
        """The archive key prefix for this feed."""
        return f"amazon/{self.report_type}/"


SALES = Feed("sales", "GET_SALES_AND_TRAFFIC_REPORT", "Sales & Traffic")
INVENTORY = Feed("inventory", "GET_FBA_MYI_ALL_INVENTORY_DATA", "Inventory")
LISTINGS = Feed("listings", "GET_MERCHANT_LISTINGS_ALL_DATA", "Listings")
CATALOG = Feed("catalog", "catalog", "Catalog")

FEEDS = (SALES, INVENTORY, LISTINGS, CATALOG)
