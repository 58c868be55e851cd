"""Warehouse metadata tables: profiles, properties and lineage."""
