"""Batch plans that write: export parts, manifests, ledger entries and refresh runs."""
