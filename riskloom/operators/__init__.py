"""Domain-agnostic DataFrame operators, parameterized by keys, measures and sort orders."""
