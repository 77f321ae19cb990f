"""Pluggable embedding and extraction models: offline defaults and adapters for hosted services."""
