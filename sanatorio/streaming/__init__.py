"""Structured Streaming jobs: sales, consultations, sale lines and registrations."""
