"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package.
"""

from gridhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
