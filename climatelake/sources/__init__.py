"""Readers: broker records, files, layer datasets, catalog tables, open-data documents."""
