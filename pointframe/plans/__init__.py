"""Named jobs over a folder of stored tables; each takes (spark, root, **parameters)."""
