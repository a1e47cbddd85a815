"""DataFrame operators, parameterized by column name to work on any wide table with a numeric label."""
