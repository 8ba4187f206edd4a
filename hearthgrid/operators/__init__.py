"""Lazy DataFrame operators. Each returns a DataFrame and triggers no job."""
