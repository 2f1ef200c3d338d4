"""Domain-agnostic DataFrame operators that handle skew so that hot keys do not overload a task."""
