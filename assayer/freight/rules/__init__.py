"""Catalog rules applied to the relevant columns of the freight dataset."""
