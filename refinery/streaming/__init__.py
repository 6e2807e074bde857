"""Structured Streaming loads that keep the cleaned tables current as delivery files arrive."""
