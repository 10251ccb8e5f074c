"""Feed definitions, landing streams, schema inference and rescue of bad values."""
