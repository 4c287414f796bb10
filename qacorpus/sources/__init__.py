"""Readers of the landed tables, JSON envelope files and document-store folders."""
