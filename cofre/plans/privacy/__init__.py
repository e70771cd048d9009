"""Protect personal data (PII) from unauthorized access and erase it for deleted customers."""
