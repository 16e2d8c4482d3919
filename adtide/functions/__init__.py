"""Column -> Column helpers: delimited fields, hour arithmetic, tags, globs."""
