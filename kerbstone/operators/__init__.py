"""DataFrame operators that take column names as arguments and compose with `DataFrame.transform`."""
