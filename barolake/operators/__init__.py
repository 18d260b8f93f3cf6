"""Generic DataFrame operators, parameterized by keys, columns and schemas."""
