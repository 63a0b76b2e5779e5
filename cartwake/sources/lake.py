"""Data lake directory layout for raw inputs and daily outputs."""

from dataclasses import dataclass
from datetime import date

# The directory names that the storefront writes to and that downstream systems read from.
RAW = "raw"
CUSTOMERS = "prod"
PROMOTIONAL = "promotional"
ANALYTICS = "analytics"
SUPERSEDED = "superseded"


@dataclass(frozen=True)
class Lake:
    """A shop's data lake, rooted at any path that Spark can resolve.

    ::

        raw/YYYYMMDD/**                      activity as JSON Lines, by upload date
        prod/**                              customers, one JSON array per file
        promotional/batch_date=YYYY-MM-DD/   discount segments
        analytics/batch_date=YYYY-MM-DD/     enriched events
        quarantine/                          malformed input
        ledger/                              backfill status per day
        receipts/                            upload receipts
        insights/                            region, day and error reports
        superseded/                          outputs replaced by a rerun

    Attributes:
        root: The root directory of the lake.
        customer_root: An optional separate root for ``prod/``, to isolate personal data.
    """

    root: str
    customer_root: str | None = None

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def customer_path(self, *parts: str) -> str:
        """Build a path under the customer data root."""
        return "/".join([(self.customer_root or self.root).rstrip("/"), *parts])


def raw_folder(day: date) -> str:
    """Return the raw activity directory for a batch date, relative to the lake root."""
    return f"{RAW}/{day.isoformat().replace('-', '')}"
