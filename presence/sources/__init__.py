"""Readers: input tables with explicit schemas, text-time parsing and JDBC."""
