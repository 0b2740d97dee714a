"""Storage and loading for the four insert-only warehouse tables, backed by files, a catalog or a database."""
