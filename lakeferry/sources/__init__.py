"""Readers and writers for lake files, stored tables, the catalog, warehouses and web APIs."""
