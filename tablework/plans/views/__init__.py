"""Reporting views. Each query registers its result as a session-scoped SQL view of the same name."""
