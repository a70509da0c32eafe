"""DataFrame operators: shaping, points, counters, rollups, inventory, catalog, routing."""
