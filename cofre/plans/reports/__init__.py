"""Customer reports for the app, with PII masked."""
