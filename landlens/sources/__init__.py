"""Readers for the listing, request and district tables, and the shared work folder."""
