"""Named jobs: each reads the tables below a root folder and returns the
result DataFrame of one report, merge or check."""
