"""DataFrame transformations, from catalog mapping to dashboards, trends and comparisons."""
