"""DataFrame-to-DataFrame operators: prefix aggregates, windows, changelogs, top-k, searches."""
