"""Readers for the raw tables: schema-checked scans plus the cleaning that
turns raw rows into one current, valid row per key."""
