"""Readers for the drop-folder listing, the extracted pivot caches and decoded wide reports."""
