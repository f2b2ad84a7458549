"""Typed readers of landed feeds and raw file formats."""
