"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage.
"""

from cellarscope.session import register_module_by_value

register_module_by_value(__name__)
