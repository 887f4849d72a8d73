"""Read source tables and conform them to the standard schema."""

from fleetposture.sources.locations import Location
from fleetposture.sources.warehouse import Source, Warehouse

__all__ = ["Location", "Source", "Warehouse"]
