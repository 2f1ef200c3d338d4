"""Test suite for cellarscope."""
