"""Schedulable pipeline jobs. Each reads tables from one schema and writes its results to another."""
