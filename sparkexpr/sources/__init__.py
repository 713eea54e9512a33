"""Readers and writers for the formats of an RNA-seq analysis."""
