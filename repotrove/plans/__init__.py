"""Catalog jobs: each checks that the catalog exists, composes operators and saves the
tables it changes through the catalog store."""
