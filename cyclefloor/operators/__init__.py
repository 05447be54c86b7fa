"""DataFrame-to-DataFrame operators; each takes the key columns so any keyed panel works."""
