"""Readers of the warehouse tables and parsers of the landed JSON bodies."""
