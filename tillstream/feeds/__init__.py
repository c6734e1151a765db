"""Parsers that convert raw payloads and lookup files into typed business records.

All transforms support both batch and streaming DataFrames.
"""
