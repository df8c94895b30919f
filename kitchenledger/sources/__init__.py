"""Declared schemas, raw export readers and catalog tables."""
