"""Structured Streaming jobs that keep warehouse tables current as input files arrive."""
